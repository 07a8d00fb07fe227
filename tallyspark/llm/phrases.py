"""Phrase collocations, mined by Toivonen's method.

A sample of the documents proposes phrases that may be frequent. One pass over all
documents then counts these and their negative border exactly: the phrases outside the
proposals whose shorter parts all lie inside. A border phrase that turns out frequent was
missed by the sample. It joins the proposals, and another pass counts what it adds to the
border, until no such phrase is left. A last pass spells out the frequent phrases. The
sample only saves passes: without it the same steps would count phrases one word longer
each time.

Tasks know the proposals from a bit array of fixed size, whatever the size of the corpus.
A bit set by chance makes a pass count a phrase for nothing and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_documents, saved
from tallyspark.llm.words import Words, gap_bytes, mixed_bits, slices, split_words

#: Characters that end a piece of text; no phrase goes across them.
BREAKS = gap_bytes(".,;:!?", range(10, 14))
GAPS = BREAKS | gap_bytes(" \t")
LEAST, LONGEST, BEST = 100, 5, 2000
#: Documents in the sample, one in so many, and how often a proposal must occur there:
#: about half of what a phrase at the limit would show.
SAMPLED = 25
#: Bits of the array of proposals (8 MB).
FILTER_BITS = 1 << 26
UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _parts(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, the piece that each lies in, and word hashes that differ by language."""
    words = split_words(texts, GAPS, lower=True)
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    piece = np.cumsum(BREAKS[words.data], dtype=np.int64)[words.start] + owner
    names = split_words(langs, np.zeros(256, bool))
    seeds = np.zeros(len(langs), np.uint64)
    seeds[np.diff(names.first) > 0] = names.hashes
    return words, piece, mixed_bits(words.hashes + seeds[owner])


def _holds(bits: np.ndarray | None, grams: np.ndarray) -> np.ndarray:
    """Whether the proposals hold phrases; without an array they hold all."""
    if bits is None:
        return np.ones(len(grams), bool)
    at = (grams >> 3) & (FILTER_BITS - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1


def _starts(piece: np.ndarray, hashes: np.ndarray, bits: np.ndarray | None, before: np.ndarray | None = None):
    """For 1 to ``LONGEST`` words: where phrases start whose shorter parts are all proposed.

    Yields the length, the first words, the phrases' hashes (their last three bits are the
    length), and which of them had that already with the proposals ``before``.
    """
    n, rolled = len(hashes), hashes.copy()
    at, done = np.arange(n), np.full(n, before is not None)
    for k in range(1, LONGEST + 1):
        if k > 1:
            at = np.flatnonzero(inside[:-1] & inside[1:])
            at = at[piece[at] == piece[np.minimum(at + k - 1, n - 1)]]
            done = old[at] & old[at + 1]
            rolled[at] = rolled[at] * _BASE + hashes[at + k - 1]
        grams = (mixed_bits(rolled[at]) & ~np.uint64(7) | np.uint64(k)).astype(np.int64)
        yield k, at, grams, done
        inside, old = np.zeros((2, n + 1), bool)
        inside[at] = _holds(bits, grams)
        old[at] = done & _holds(before, grams)


def _joined(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Runs of words as strings, joined by one space."""
    size = words.end[last] - words.start[first]
    ends = np.cumsum(size)
    out = words.data[np.repeat(words.start[first] - ends + size, size) + np.arange(size.sum())]
    out[out == 9] = 32
    keep = out != 32
    keep[1:] |= out[:-1] != 32
    cuts = np.append(0, np.cumsum(keep))[np.append(0, ends)].astype(np.int32)
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(cuts), pa.py_buffer(out[keep]))


def _bit_array(grams: DataFrame) -> np.ndarray:
    """Bit array of the column ``gram``; at most ``FILTER_BITS / 64`` rows reach the driver."""
    bit = f"(shiftright(gram, 3) & {FILTER_BITS - 1}L)"
    words = grams.groupBy(F.expr(f"cast(shiftright({bit}, 6) as int)").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({bit} & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return out


def _counted(docs: DataFrame, bits: np.ndarray | None, before: np.ndarray | None = None) -> DataFrame:
    """Counts of the proposals and their border by hash, but for those of an earlier pass."""
    shared = docs.sparkSession.sparkContext.broadcast((bits, before))

    def count(batches):
        for batch in slices(batches):
            _, piece, hashes = _parts(batch.column("text"), batch.column("lang"))
            grams = np.concatenate([found[~done] for _, _, found, done in _starts(piece, hashes, *shared.value)])
            grams, n = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], names=["gram", "n"])

    found = docs.select("text", "lang").mapInArrow(count, "gram long, n long")
    return found.groupBy("gram").agg(F.sum("n").alias("n"))


def _spelled(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Counts of the phrases in ``bits`` by their words: ``lang``, ``phrase``, ``n``.

    The empty phrase counts all words of a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches):
        for batch in slices(batches):
            words, piece, hashes = _parts(batch.column("text"), batch.column("lang"))
            grams, first, last = [], [], []
            for k, at, found, _ in _starts(piece, hashes, shared.value):
                held = _holds(shared.value, found)
                grams.append(found[held])
                first.append(at[held])
                last.append(at[held] + k - 1)
            _, one, n = np.unique(np.concatenate(grams), return_index=True, return_counts=True)
            first, last = np.concatenate(first)[one], np.concatenate(last)[one]
            owner = np.searchsorted(words.first, first, "right") - 1
            size = np.diff(words.first)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner)), _joined(words, first, last), pa.array(n)],
                                             names=["lang", "phrase", "n"])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([""] * len(size), pa.string()), pa.array(size)],
                                             names=["lang", "phrase", "n"])

    found = docs.select("text", "lang").mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, sampled: int = SAMPLED) -> DataFrame:
    """Phrases of 1 to ``LONGEST`` words that occur ``least`` times or more in their language.

    Columns ``lang``, ``phrase`` and ``n``; the empty phrase counts all the words of a
    language, however few. The passes tell phrases apart by 64-bit hashes; those that they
    find frequent are counted once more by their words.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("phrases")), F.lit(sampled)) == 0)
    proposed = _counted(sample, None).where(F.col("n") >= max(2, least // (2 * sampled)))
    bits, before, frequent = _bit_array(proposed), None, np.zeros(FILTER_BITS // 64, np.int64)
    while True:
        found = saved(spark, _counted(docs, bits, before).where(F.col("n") >= least), "frequent-hashes")
        found = _bit_array(found)
        frequent |= found
        if not (found & ~bits).any():  # no border phrase is frequent
            break
        bits, before = bits | found, bits
    return _spelled(docs, frequent).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _whole(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, sampled: int = SAMPLED) -> DataFrame:
    """The phrases of each language whose words occur together most above chance.

    A phrase of 2 to ``LONGEST`` words that occurs ``a`` times scores
    ``1000 * a * n / (l * r)``, rounded down, where ``n`` counts the language's words, and
    ``l`` and ``r`` the two parts of the phrase at the cut with the lowest score. Phrases
    that never occur outside one longer phrase are left out. A missing language is ``und``;
    NULL and empty texts hold no words. Rows that repeat count each time.
    """
    spark = docs.sparkSession
    known = saved(spark, frequent_phrases(docs, least, sampled), "frequent")
    words = known.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    longer = words.where("size(words) > 1")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    # If a phrase always occurs inside a longer one, then also inside one a single word longer.
    inner = longer.where("size(words) > 2").select("lang", "n", F.explode(F.array(
        part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))).alias("phrase"))
    own = longer.join(inner, ["lang", "phrase", "n"], "left_anti")
    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.size("words")).alias("rest"))
    counts = known.where("phrase <> ''")
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(saved(spark, known.where("phrase = ''").select("lang", "n"), "words"), "lang"))
    cuts = cuts.withColumns({"_above": 1000 * _whole("a") * _whole("n"), "_below": _whole("l") * _whole("r")})
    scored = cuts.withColumn("score", F.expr("_above div _below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("least")).select("lang", "phrase", "least.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in the whole ``documents`` table."""
    return collocations(read_documents(spark, tables_dir))
