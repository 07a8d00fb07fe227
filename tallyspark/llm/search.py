"""Ranked lexical search with norm buckets.

A text scores, for every query term it holds, the term's weight times a share that
saturates with the term's frequency and shrinks with the text's length. These products
are the text's impact vector, and a score is its inner product with the query's counts.

Vectors are laid out by falling length in buckets. The longest give each query a first
threshold, the score of its last place. A bucket is skipped for a query when the
Cauchy-Schwarz bound of its longest vector stays below the threshold. Inside, a query's
weakest terms, whose greatest impacts in the bucket can't reach the threshold together,
propose no text; the others' impacts plus a bound on the rest leave few survivors. These
are scored exactly, in integers.

Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_documents, saved
from tallyspark.llm.words import gap_bytes, slices, split_words

#: Everything but ASCII letters and digits and other scripts' characters ends a term.
GAPS = gap_bytes(range(48), range(58, 65), range(91, 97), range(123, 128))
PLACES = 10
#: Queries searched together; more are searched in turn.
BLOCK = 500
BUCKET = 4096
#: Share of the vectors, the longest, that give the first thresholds.
FIRST = 0.02
#: Stands for a NULL id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """A block of queries: sorted hashes of all their terms, and per query its terms' places and counts."""

    hashes: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        words = split_words(pa.array(texts, pa.string()), GAPS, lower=True)
        hashes, place = np.unique(words.hashes, return_inverse=True)
        found = [np.unique(place[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:], strict=False)]
        return cls(hashes, [t for t, _ in found], [n for _, n in found])


def term_vectors(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Per row: ``doc_id``, ``n`` (all its terms), and the places and frequencies of those in ``hashes``."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches):
        known = shared.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), GAPS, lower=True)
            n = np.diff(words.first)
            place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            hit = known[place] == words.hashes if len(known) else np.zeros(len(place), bool)
            key, tf = np.unique(np.repeat(np.arange(len(n)), n)[hit] * len(known) + place[hit], return_counts=True)
            cuts = pa.array(np.searchsorted(key, np.arange(len(n) + 1) * len(known)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (key % max(len(known), 1), tf))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(n), *lists],
                                             names=["doc_id", "n", "terms", "tf"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


def term_weights(vectors: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """Weight of each query term, the texts that hold any term, and all their terms."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "df"])

    whole = vectors.agg(F.count_if(F.col("n") > 0).alias("texts"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    found = vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = np.zeros(n_terms, np.int64)
    for row in found.collect():  # one row per query term at most
        df[row["term"]] = row["df"]
    top = 2 * whole["texts"] + 2
    return np.array([math.floor(1000 * math.log(top / (2 * d + 1))) for d in df.tolist()], np.int64), whole["texts"], whole["terms"]


def impact_vectors(vectors: DataFrame, weights: np.ndarray, n_texts: int, n_terms: int) -> DataFrame:
    """Replace frequencies by ``impacts`` and add ``length``, the vector's norm; longest first.

    Rows without a query term can't score and are left out.
    """
    def weigh(batches):
        for batch in batches:
            terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            n, cuts = batch.column("n").to_numpy(), batch.column("terms").offsets.to_numpy()
            cuts = cuts - cuts[0]
            size = 25 + 75 * n * n_texts // n_terms
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(size, np.diff(cuts))))
            squares = np.append(0, np.cumsum(impacts.astype(float) ** 2 / np.maximum(weights[terms], 1)))
            lists = (pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(x)) for x in (terms.astype(np.int32), impacts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(np.maximum(np.diff(squares[cuts]), 0))), *lists],
                names=["doc_id", "length", "terms", "impacts"])

    found = vectors.where("size(terms) > 0").mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")
    return found.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))


class _Bucket:
    """Impacts of some vectors by term."""

    def __init__(self, rows: pa.RecordBatch, n_terms: int):
        self.ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.lengths = rows.column("length").to_numpy()
        terms = rows.column("terms").flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(rows.column("terms").offsets.to_numpy()))[order]
        self.impacts = rows.column("impacts").flatten().to_numpy()[order]
        self.cuts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.cuts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.impacts, self.cuts[held])

    def sums(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Exact inner products of all rows with some of a query's terms."""
        out = np.zeros(len(self.ids), np.int64)
        for term, count in zip(terms.tolist(), counts.tolist(), strict=True):
            some = slice(self.cuts[term], self.cuts[term + 1])
            out[self.rows[some]] += count * self.impacts[some]
        return out

    def candidates(self, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may score ``least`` or more, with their exact scores."""
        none = np.zeros(0, np.int64)
        norm = math.sqrt(float((counts.astype(float) ** 2 * weights[terms]).sum()))
        if norm * self.lengths.max() * (1 + 1e-9) < least:
            return none, none
        greatest = counts * self.most[terms]
        order = np.argsort(greatest, kind="stable")
        terms, counts, reach = terms[order], counts[order], np.cumsum(greatest[order])
        weak = int(np.searchsorted(reach, least))  # these can't reach it together
        if weak == len(terms):
            return none, none
        strong = self.sums(terms[weak:], counts[weak:])
        rest = float((counts[:weak].astype(float) ** 2 * weights[terms[:weak]]).sum())
        bound = np.minimum(reach[weak - 1] if weak else 0, math.sqrt(rest) * self.lengths * (1 + 1e-9) + 1)
        rows = np.flatnonzero((strong > 0) & (strong + bound >= least))
        if weak and len(rows):
            strong = strong + self.sums(terms[:weak], counts[:weak])
        return rows, strong[rows]


def _buckets(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[_Bucket]:
    for batch in batches:
        for at in range(0, batch.num_rows, BUCKET):
            yield _Bucket(batch.slice(at, BUCKET), n_terms)


def best_places(vectors: DataFrame, queries: Queries, weights: np.ndarray, places: int, least: np.ndarray) -> DataFrame:
    """Best rows of each partition per query: ``query``, ``doc_id``, ``score``, none below ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches):
        asked, own = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.terms)
        bar = np.maximum(least, 1)
        for bucket in _buckets(batches, len(own)):
            for q, (terms, counts) in enumerate(zip(asked.terms, asked.counts, strict=True)):
                rows, scores = bucket.candidates(terms, counts, own, int(bar[q])) if len(terms) else ((), ())
                if len(rows):
                    ids, scores = np.append(found[q][0], bucket.ids[rows]), np.append(found[q][1], scores)
                    keep = np.lexsort((ids, -scores))[:places]
                    found[q] = ids[keep], scores[keep]
                    if len(keep) == places:
                        bar[q] = max(bar[q], scores[keep[-1]])
        query = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        ids, scores = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        keep = scores > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(query[keep].astype(np.int32)), pa.array(ids[keep], mask=ids[keep] == _NO_ID), pa.array(scores[keep])],
            names=["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query int, doc_id long, score long")


def _ranked(found: DataFrame, places: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)


def _search_block(docs: DataFrame, texts: list[str | None], places: int) -> DataFrame:
    """Best rows per query, numbered by its place in ``texts``: ``query``, ``rank``, ``doc_id``, ``score``."""
    spark, queries = docs.sparkSession, Queries.of(texts)
    vectors = saved(spark, term_vectors(docs, queries.hashes), "term-vectors")
    weights, n_texts, n_terms = term_weights(vectors, len(queries.hashes))
    impacts = saved(spark, impact_vectors(vectors, weights, n_texts, max(n_terms, 1)), "impacts")
    cut = impacts.agg(F.percentile_approx("length", 1 - FIRST).alias("cut")).first()["cut"] or 0.0
    none = np.zeros(len(texts), np.int64)
    first = saved(spark, _ranked(best_places(impacts.where(F.col("length") >= cut), queries, weights, places, none), places), "first")
    least = none.copy()
    for row in first.where(F.col("rank") == places).collect():  # one row per query
        least[row["query"]] = row["score"]
    rest = best_places(impacts.where(F.col("length") < cut), queries, weights, places, least)
    return _ranked(first.drop("rank").unionByName(rest), places)


def search(docs: DataFrame, items: DataFrame, places: int = PLACES) -> DataFrame:
    """The ``places`` best rows of ``docs`` for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores go by ascending ``doc_id``, NULL last. Texts without a common term don't
    score, so NULL and empty texts find nothing and aren't found. Repeated rows of ``docs``
    take a place each; equal items are searched once, and items that share an id but not
    the text are ranked each by itself.
    """
    spark = docs.sparkSession
    items = saved(spark, items.select("item_id", "text").distinct(), "items")
    blocks = -(-items.count() // BLOCK)
    out = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about BLOCK rows
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(some)],
                                      items.select(F.lit(0).alias("query"), "item_id").schema)
        found = _search_block(docs, [row["text"] for row in some], places).join(F.broadcast(names), "query")
        found = found.select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else items.select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in (
        ("rank", "int"), ("doc_id", "long"), ("score", "long")))).limit(0)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents of the whole ``documents`` table for each ``benchmark`` item."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
