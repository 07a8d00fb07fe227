"""Nearest neighbours by inner product with an inverted multi-index.

Each vector half has its own codebook, and a vector's cell is the pair of its nearest
centroids. A query visits the pairs by the sum of its two halves' products with the
centroids, largest first, until the visited cells hold a set share of all vectors; a heap
yields the pairs without scoring them all. The vectors in those cells are reranked by
their exact product with the query.

The codebooks, and the share that finds nearly all neighbours, are fitted on a sample.
Every vector is indexed. Cells lie in blocks of bounded size, large ones in several, and
queries come in parts of bounded size, so each task holds one block and one part.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import saved
from tallyspark.llm.groups import whole_blocks

NEIGHBOURS = 20
#: Vectors to fit on, about; chosen by a hash of the id.
SAMPLE = 10_000
CENTROIDS = 64
#: Share of the sample's true neighbours that the visited cells must hold.
RECALL = 0.95
BLOCK_VECTORS, PART_QUERIES = 16_000, 4_000


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * vectors @ centroids.T - (centroids ** 2).sum(1)).argmax(1)


def _centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """k-means, started from evenly spaced vectors."""
    found = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(12):
        near = _nearest(vectors, found)
        sizes = np.bincount(near, minlength=k)
        sums = np.stack([np.bincount(near, column, k) for column in vectors.T], 1) if vectors.shape[1] else found
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


@dataclass
class MultiIndex:
    """Codebooks of both halves and the share of all vectors that a query visits."""

    books: tuple[np.ndarray, np.ndarray]
    share: float = 1.0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.books[0].shape[1]
        return vectors[:, :middle], vectors[:, middle:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        one, other = (_nearest(half, book) for half, book in zip(self.halves(vectors), self.books, strict=True))
        return one * len(self.books[1]) + other

    def visit(self, query: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
        """Cells by summed product, best first, until they hold ``wanted`` vectors."""
        scores = [(half @ book.T)[0] for half, book in zip(self.halves(query[None]), self.books, strict=True)]
        orders = [np.argsort(-s, kind="stable").tolist() for s in scores]
        one, other = (s[o].tolist() for s, o in zip(scores, orders, strict=True))
        width, found, held = len(other), [], 0
        heap = [(-one[0] - other[0], 0, 0)]
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = orders[0][i] * width + orders[1][j]
            if sizes[cell]:
                found.append(cell)
                held += sizes[cell]
            if j + 1 < width:
                heapq.heappush(heap, (-one[i] - other[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - other[0], i + 1, 0))
        return found


def fit_index(sample: np.ndarray) -> MultiIndex:
    """Codebooks for a sample of vectors, and the share to visit for ``RECALL`` on it."""
    k, middle = max(1, min(CENTROIDS, len(sample) // 8)), sample.shape[1] // 2
    index = MultiIndex((_centroids(sample[:, :middle], k), _centroids(sample[:, middle:], k)))
    cells = index.cells(sample)
    sizes, depths = np.bincount(cells, minlength=k * k), []
    for i in np.linspace(0, len(sample) - 1, min(200, len(sample))).astype(int):
        products = sample @ sample[i]
        products[i] = -np.inf
        order = index.visit(sample[i], sizes, len(sample))
        reached = np.zeros(k * k)
        reached[order] = np.cumsum(sizes[order]) / len(sample)
        depths += reached[cells[np.argsort(-products)[:NEIGHBOURS]]].tolist()
    index.share = float(np.quantile(depths, RECALL))
    return index


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has the most common length, finite components and isn't zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = vectors.where(F.col("embedding").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False))
                         & F.exists("embedding", lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (length["n"] if length else 0))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(batches):
    """Best neighbours within each block, for the queries of one part."""
    for block in whole_blocks(batches):
        asks = block.column("visits").is_valid().to_numpy()
        ids, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("embedding"))
        entries, kept, cells = vectors[~asks], ids[~asks], block.column("cell").to_numpy()[~asks]
        visits = block.column("visits").filter(pa.array(asks)).to_pylist()
        rows = []
        for query, own, bits in zip(vectors[asks], ids[asks], visits, strict=True):
            near = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))[cells] & (kept != own))
            if not len(near):
                continue
            scores = entries[near] @ query
            if len(near) > NEIGHBOURS:
                # Equal vectors may differ in the last bits here; the exact sums below don't.
                least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS]
                near = near[scores >= least - 1e-9 * max(1.0, abs(least))]
            scores = (entries[near] * query).sum(1)
            best = np.lexsort((kept[near], -scores))[:NEIGHBOURS]
            rows.append((np.full(len(best), own), kept[near][best], scores[best]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)],
                                             names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The nearest found of all other ``vectors`` for each of the ``queries``.

    Both have ``vec_id`` and ``embedding``. Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to the
    smaller id. Unusable vectors (see ``usable``) neither ask nor answer.
    """
    spark = vectors.sparkSession
    vectors = saved(spark, usable(vectors.select("vec_id", "embedding")), "vectors")
    length = vectors.select(F.size("embedding").alias("n")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    n = vectors.count()
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE / n))
    sample = sample.orderBy("vec_id").select("embedding").toArrow().column(0)
    index = fit_index(_matrix(sample if len(sample) else vectors.limit(1).select("embedding").toArrow().column(0)))

    def place(batches):
        for batch in batches:
            cells = index.cells(_matrix(batch.column("embedding"))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], names=["vec_id", "embedding", "cell"])

    placed = saved(spark, vectors.mapInArrow(place, "vec_id long, embedding array<float>, cell int"), "cells")
    sizes = np.zeros(len(index.books[0]) * len(index.books[1]), np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    # A cell begins in the block where its first vector falls and may span several.
    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // BLOCK_VECTORS, np.maximum(ends - 1, 0) // BLOCK_VECTORS
    asking = queries.select("vec_id", "embedding").where(F.size("embedding") == length["n"])
    asking = asking.join(vectors.select("vec_id").distinct(), "vec_id", "left_semi")
    parts = max(1, -(-asking.count() // PART_QUERIES))

    def ask(batches):
        for batch in batches:
            visits, blocks = [], []
            for query in _matrix(batch.column("embedding")) if batch.num_rows else []:
                cells = index.visit(query, sizes, max(index.share * n, 2 * NEIGHBOURS))
                chosen = np.zeros(len(sizes), np.uint8)
                chosen[cells] = 1
                visits.append(np.packbits(chosen).tobytes())
                blocks.append(sorted({b for c in cells for b in range(first[c], last[c] + 1)}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.binary()), pa.array(blocks, pa.list_(pa.int64()))],
                                             names=["vec_id", "embedding", "visits", "blocks"])

    asked = asking.mapInArrow(ask, "vec_id long, embedding array<float>, visits binary, blocks array<long>").select(
        "vec_id", "embedding", F.lit(0).alias("cell"), "visits", F.explode("blocks").alias("at"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    begins, spans = (F.array(*(F.lit(int(x)) for x in values))[F.col("cell")] for values in (first, last - first + 1))
    dealt = placed.select("vec_id", "embedding", "cell", F.lit(None).cast("binary").alias("visits"),
                          (begins + F.pmod(F.xxhash64("vec_id"), spans)).cast("long").alias("at"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("part"))
    blocks = dealt.unionByName(asked).withColumn("block", F.xxhash64("at", "part")).drop("at", "part")
    found = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(
        _search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of the ``embeddings`` table, by id."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
