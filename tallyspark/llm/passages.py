"""Removal of passages that repeat, with super-k-mer partitioning.

A window is ``WINDOW`` consecutive words of one document. Its minimiser is the least hash
of the ``SEED``-word groups in it, so equal windows share a minimiser. Consecutive windows
with one minimiser travel to its bucket as one packed string instead of a string each;
there the windows are sorted and counted. Equal packed strings travel once.

Windows whose minimiser occurs once in the corpus can't repeat. A bit array of fixed size
marks the minimisers seen more often, and the rest isn't sent. At any size of the corpus
this only saves traffic: a bit set by chance sends a string for nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_documents, saved
from tallyspark.llm.groups import many_blocks
from tallyspark.llm.words import Words, slices, split_words, windows

WINDOW, SEED = 35, 4
#: Windows in one packed string; its repeated windows fit the bits of a long.
PACKED = WINDOW - SEED + 1
#: Bits of the array of repeated minimisers (8 MB).
FILTER_BITS = 1 << 26
#: Packed strings of one minimiser that are counted together. Minimisers with more have
#: their windows dealt out one by one.
BUCKET = 20_000


def _best(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``PACKED`` neighbours, a power of two."""
    width = 1
    while width < PACKED:
        values = choose(values[:len(values) - width], values[width:])
        width *= 2
    return values


def _least_seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Seed hash at each word, and minimiser of the window there, 0 if it isn't whole."""
    seeds, _ = windows(words, SEED)
    least = _best(np.append(seeds, np.zeros(PACKED - 1, np.uint64)), np.minimum)
    last = np.repeat(words.first[1:], np.diff(words.first))
    return seeds, np.where(np.arange(len(seeds)) + WINDOW <= last, np.maximum(least, np.uint64(1)), np.uint64(0))


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run that shares a minimiser."""
    least = _least_seeds(words)[1]
    starts = np.flatnonzero(least)
    if not len(starts):
        return np.zeros(0, np.int64), starts, starts
    least = least[starts]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(starts) > 1)]))
    sizes = np.diff(np.append(first, len(starts)))
    # A word group that recurs can prolong a run; longer ones are cut.
    pieces = -(-sizes // PACKED)
    at = np.repeat(first, pieces) + PACKED * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return least[at].astype(np.int64), starts[at], np.diff(np.append(at, len(starts))).clip(max=PACKED)


def _minimisers(batches):
    for batch in slices(batches):
        # A seed counts once for each place where it is the least of some window.
        seeds, least = _least_seeds(split_words(batch.column("text")))
        most = _best(np.append(np.zeros(PACKED - 1, np.uint64), least), np.maximum)
        found, n = np.unique(seeds[(most == seeds) & (most > 0)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["minimiser", "n"])


def _repeated_minimisers(docs: DataFrame) -> np.ndarray:
    """Bit array of the minimisers that occur more than once."""
    counted = docs.select("text").mapInArrow(_minimisers, "minimiser long, n long").groupBy("minimiser").agg(F.sum("n").alias("n"))
    bit = F.pmod("minimiser", F.lit(FILTER_BITS))
    words = counted.where("n > 1").groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(minimiser, {FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return out


def _marked(words: Words, dup: np.ndarray) -> np.ndarray:
    """Bits of each string's repeated windows; every string has at most ``PACKED``."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    place = np.arange(len(dup)) - words.first[owner]
    out = np.zeros(len(words.first) - 1, np.int64)
    np.bitwise_or.at(out, owner[dup], np.int64(1) << place[dup])
    return out


def _count_buckets(batches):
    """Repeated windows of every packed string, as bits; equal windows share a bucket."""
    for bucket in many_blocks(batches):
        words = split_words(bucket.column("packed").combine_chunks().cast(pa.string()))
        found, whole = windows(words, WINDOW)
        copies = np.repeat(bucket.column("n").to_numpy(), np.diff(words.first))
        order = np.flatnonzero(whole)[np.argsort(found[whole], kind="stable")]
        fresh = np.flatnonzero(np.concatenate([[True], np.diff(found[order]) != 0]))
        total = np.add.reduceat(copies[order], fresh)
        dup = np.zeros(len(found), bool)
        dup[order] = np.repeat(total, np.diff(np.append(fresh, len(order)))) > 1
        marks = _marked(words, dup)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.column("string").to_pylist(), pa.binary()), pa.array(marks)],
                                         names=["string", "marks"])


def _single_windows(batches):
    for batch in slices(batches, "packed"):
        words = split_words(batch.column("packed").cast(pa.string()))
        found, whole = windows(words, WINDOW)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        rows, place = pa.array(owner[whole]), (np.arange(len(found)) - words.first[owner])[whole]
        yield pa.RecordBatch.from_arrays(
            [batch.column("string").take(rows), batch.column("block").take(rows), batch.column("n").take(rows),
             pa.array(found[whole].astype(np.int64)), pa.array(place.astype(np.int32))],
            names=["string", "block", "n", "window", "place"])


def _marks(strings: DataFrame) -> DataFrame:
    """Bits of the repeated windows of each packed string that has any."""
    spark = strings.sparkSession
    crowded = saved(spark, strings.groupBy("block").count().where(F.col("count") > BUCKET).select("block"), "crowded")
    few = strings.join(crowded, "block", "left_anti").repartition("block").sortWithinPartitions("block")
    marks = few.mapInArrow(_count_buckets, "string binary, marks long")
    single = strings.join(crowded, "block", "left_semi").select("string", "block", "n", "packed").mapInArrow(
        _single_windows, "string binary, block long, n long, window long, place int")
    single = saved(spark, single, "windows")
    repeated = saved(spark, single.groupBy("block", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n"), "repeated")
    dealt = single.join(repeated, ["block", "window"]).groupBy("string").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("marks"))
    return marks.unionByName(dealt).where("marks <> 0")


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where repeated windows start: per text key, arrays ``starts`` and ``marks``.

    Bit ``i`` of a mark stands for the window that begins ``i`` words after the start.
    """
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(_repeated_minimisers(docs))

    def pack(batches):
        for batch in slices(batches):
            keys, texts = batch.column("copy").to_pylist(), batch.column("text").to_pylist()
            words = split_words(batch.column("text"))
            least, first, n = _runs(words)
            bit = least & (FILTER_BITS - 1)
            keep = (bits.value[bit >> 6] >> (bit & 63)) & 1 == 1
            least, first, n = least[keep], first[keep], n[keep]
            owner = np.searchsorted(words.first, first, "right") - 1
            at, strings, split, current = first - words.first[owner], [], [], -1
            for i, a, k in zip(owner.tolist(), at.tolist(), n.tolist(), strict=True):
                if i != current:
                    split, current = texts[i].encode().split(), i
                strings.append(b" ".join(split[a:a + k + WINDOW - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in owner.tolist()], pa.binary()), pa.array(at.astype(np.int32)), pa.array(least),
                 pa.array([hashlib.md5(s).digest() for s in strings], pa.binary()), pa.array(strings, pa.binary())],
                names=["copy", "start", "block", "string", "packed"])

    runs = saved(spark, docs.select("text", _text_key().alias("copy")).mapInArrow(
        pack, "copy binary, start int, block long, string binary, packed binary"), "runs")
    strings = saved(spark, runs.groupBy("string").agg(
        F.count("*").alias("n"), F.first("block").alias("block"), F.first("packed").alias("packed")), "strings")
    marks = saved(spark, _marks(strings), "marks")
    found = runs.select("copy", "start", "string").join(marks, "string")
    # Copies of a text repeat its rows.
    found = found.groupBy("copy", "start").agg(F.first("marks").alias("marks"))
    return found.groupBy("copy").agg(F.collect_list(F.struct("start", "marks")).alias("found")).select(
        "copy", F.col("found.start").alias("starts"), F.col("found.marks").alias("marks"))


def _covered(n: int, starts: list[int] | None, marks: list[int] | None) -> np.ndarray:
    """Which of ``n`` words lie in a repeated window."""
    edge = np.zeros(n + 1, np.int64)
    if starts:
        bits = (np.array(marks)[:, None] >> np.arange(PACKED)) & 1 == 1
        at = (np.array(starts)[:, None] + np.arange(PACKED))[bits]
        np.add.at(edge, at, 1)
        np.subtract.at(edge, at + WINDOW, 1)
    return np.cumsum(edge)[:n] > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """The words of every document that lie in no repeated window.

    A window repeats if its words also start anywhere else, the same document included;
    all windows are judged on ``docs`` as given. Columns: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space. A NULL text has no
    words. Rows that repeat an id are documents of their own.
    """
    places = saved(docs.sparkSession, repeated_windows(docs), "places")
    rows = docs.select("doc_id", "text", _text_key().alias("copy")).join(places, "copy", "left").drop("copy")

    def keep(batches):
        for batch in slices(batches):
            out = []
            for text, starts, marks in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "marks")), strict=True):
                words = (text or "").encode().split()
                covered = _covered(len(words), starts, marks)
                left = [w for w, c in zip(words, covered.tolist(), strict=True) if not c] if starts else words
                out.append((len(words), int(covered.sum()), b" ".join(left)))
            n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the kept words for the whole ``documents`` table."""
    kept = without_repeats(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
