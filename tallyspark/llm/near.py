"""N-gram Jaccard join with Bayesian candidate pruning.

Texts are sets of five-word shingles; two texts are linked if their sets' Jaccard
similarity reaches the threshold. Texts that agree on some band of MinHash values are
candidates. A candidate pair's values are compared a few at a time: given the matches so
far, the posterior probability that the similarity reaches the threshold is known, and
the pair is dropped once it falls below the tolerance. What remains is verified on the
whole shingle sets.

Exact copies count as one text throughout. Candidates are gathered into classes first,
so each text travels once to where its class is verified, in blocks if the class is large.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_documents, saved
from tallyspark.llm.groups import Union, classes, in_blocks, whole_blocks
from tallyspark.llm.words import Words, mixed_bits, slices, split_words, windows

SHINGLE = 5
THRESHOLD = 0.8
#: 20 bands of 4 values miss a pair at the threshold with probability 3e-5.
BANDS, ROWS = 20, 4
HASHES = BANDS * ROWS
#: Values compared before the posterior is looked at again.
STEP = 16
TOLERANCE = 1e-6
#: Texts, and words, that one block of a large group holds from each of its two parts.
BLOCK_TEXTS, BLOCK_WORDS = 4000, 1_000_000
_FACTORS = np.random.default_rng(11).integers(1, 2**63, HASHES, np.uint64) | np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin.

    A text of fewer words than a shingle has one shingle, all its words; an empty text
    has none.
    """
    found, whole = windows(words, SHINGLE)
    sizes = np.diff(words.first)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        found[words.first[i]] = mixed_bits(np.array([hash(tuple(own.tolist())) & (2**63 - 1)], np.uint64))[0]
        whole[words.first[i]] = True
    return found[whole], np.concatenate([[0], np.cumsum(whole)])[words.first]


def signatures(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values of each text that has shingles, and which texts those are."""
    full = np.flatnonzero(np.diff(first))
    out = np.empty((len(full), HASHES), np.uint64)
    if len(full):
        for i, factor in enumerate(_FACTORS):
            out[:, i] = np.minimum.reduceat(values * factor, first[full])
    return mixed_bits(out), full


@cache
def least_matches() -> list[int]:
    """Matches that a pair needs after each step to stay a candidate.

    The similarity is uniform beforehand. Only a byte of each value is compared, so
    unequal values match once in 256 times.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    chance = grid + (1 - grid) / 256
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        likely = np.exp(m * np.log(chance) + (n - m) * np.log1p(-chance) - n * np.log(chance.max()))
        reach = likely[:, grid >= THRESHOLD].sum(1) / np.maximum(likely.sum(1), 1e-300)
        needed.append(int(np.argmax(reach >= TOLERANCE)))
    return needed


def surviving(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the other signatures stay candidates for a pair with the first."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for i, needed in enumerate(least_matches()):
        part = slice(i * STEP, (i + 1) * STEP)
        matches = matches + (others[alive, part] == one[part]).sum(1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
        if not len(alive):
            break
    return alive


def _prints(batches):
    for batch in slices(batches):
        words = split_words(batch.column("text"))
        found, full = signatures(*shingles(words))
        bands = found.reshape(-1, BANDS, ROWS)
        keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            keys = mixed_bits(keys ^ bands[:, :, i])
        at = {i: k for k, i in enumerate(full.tolist())}
        row = [at.get(i) for i in range(batch.num_rows)]
        keys, short = keys.astype(np.int64), found.astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("copy"),
            pa.array([None if k is None else keys[k] for k in row], pa.list_(pa.int64())),
            pa.array([None if k is None else short[k].tobytes() for k in row], pa.binary()),
            pa.array(np.diff(words.first), pa.int64())], names=["doc_id", "copy", "bands", "signature", "n_words"])


def _candidate_links(batches):
    """Link the texts of a bucket whose pairs survive, as (text, least text of its class)."""
    for block in whole_blocks(batches):
        texts = block.column("copy").to_pylist()
        marks = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
        union = Union(len(texts))
        for i in range(len(texts) - 1):
            # Pairs already in one class meet again when the class is verified.
            others = i + 1 + np.flatnonzero(union.root[i + 1:] != union.root[i])
            if len(others):
                union.join(i, others[surviving(marks[i], marks[others])])
        moved = np.flatnonzero(union.root != np.arange(len(texts)))
        if len(moved):
            yield pa.RecordBatch.from_arrays([pa.array([texts[i] for i in moved], pa.binary()),
                                              pa.array([texts[union.root[i]] for i in moved], pa.binary())], names=["a", "b"])


def _verified(batches):
    """Count the links of each text in a block and name its linked class."""
    for block in whole_blocks(batches):
        block = block.take(np.unique(np.array(block.column("copy").to_pylist(), object), return_index=True)[1])
        texts, copies = block.column("copy").to_pylist(), block.column("n_docs").to_numpy()
        part, crossing = block.column("part").to_numpy(), block.column("crossing")[0].as_py()
        values, first = shingles(split_words(block.column("text").combine_chunks()))
        sets = [np.unique(values[a:b]) for a, b in zip(first, first[1:], strict=False)]
        sizes = np.array([len(s) for s in sets])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        links, union = np.zeros(len(texts), np.int64), Union(len(texts))
        held = np.zeros(ids.max(initial=0) + 1, np.int64)
        for i in range(len(texts) - 1):
            own = ids[starts[i]:starts[i + 1]]
            held[own] = 1
            common = np.add.reduceat(held[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
            held[own] = 0
            # In whole numbers: common / (all - common) >= 4 / 5.
            near = 9 * common >= 4 * (sizes[i] + sizes[i + 1:])
            if crossing:
                near &= part[i + 1:] != part[i]
            near = i + 1 + np.flatnonzero(near)
            links[i] += copies[near].sum()
            links[near] += copies[i]
            union.join(i, near)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array([texts[r] for r in union.root], pa.binary()),
                                          pa.array(links)], names=["a", "b", "links"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and number of links of every document.

    Columns: ``doc_id``; ``class_id``, the least id among the documents that links
    connect; ``n_links``, the number of other documents whose similarity reaches the
    threshold, exact copies included. A NULL or empty text has no links and is a class
    of its own. Rows that repeat an id are documents of their own here.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("copy"))
    prints = saved(spark, keyed.mapInArrow(
        _prints, "doc_id long, copy binary, bands array<long>, signature binary, n_words long"), "prints")
    texts = saved(spark, prints.where("bands IS NOT NULL").groupBy("copy").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature"), F.first("n_words").alias("n_words")), "texts")

    keys = texts.select("copy", F.explode("bands").alias("key"))
    shared = saved(spark, keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = keys.join(shared, "key").join(texts.select("copy", "signature"), "copy")
    buckets = in_blocks(members, "key", "copy", F.ceil(F.col("n") / BLOCK_TEXTS))
    candidates = classes(buckets.mapInArrow(_candidate_links, "a binary, b binary"))

    sized = saved(spark, candidates.withColumnRenamed("node", "copy").join(
        texts.select("copy", "n_docs", "first_id", "n_words"), "copy"), "candidates")
    total = saved(spark, sized.groupBy("class").agg(F.sum("n_words").alias("class_words")), "sizes")
    sized = sized.join(total, "class").withColumnRenamed("copy", "_copy")
    found = (keyed.join(sized, (F.col("copy") == F.col("_copy")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
             .select("class", "copy", "text", "n_docs", "class_words"))
    verified = saved(spark, in_blocks(found, "class", "copy", F.ceil(F.col("class_words") / BLOCK_WORDS)).mapInArrow(
        _verified, "a binary, b binary, links long"), "verified")

    links = verified.groupBy(F.col("a").alias("copy")).agg(F.sum("links").alias("links"))
    named = classes(verified.select("a", "b")).withColumnRenamed("node", "copy")
    known = (texts.select("copy", "n_docs", "first_id").join(links, "copy", "left").join(named, "copy", "left")
             .withColumn("class", F.coalesce("class", "copy")))
    known = saved(spark, known, "known")
    least = saved(spark, known.groupBy("class").agg(F.min("first_id").alias("class_id")), "least")
    known = saved(spark, known.join(least, "class").select(
        "copy", "class_id", (F.coalesce("links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links")), "known")
    return prints.select("doc_id", "copy", "bands").join(known, "copy", "left").select(
        "doc_id", F.when(F.col("bands").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the first document, by id, of each class of near duplicates.

    Documents without words all stay, and so does every row of a kept id.
    """
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table."""
    return near_duplicates(read_documents(spark, tables_dir))
