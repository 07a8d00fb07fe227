"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix takes it. Among all rates that meet the
sources' word targets, the chosen ones stay closest in entropy to taking each document
once, while the mix keeps the corpus's profile of document lengths. The optimum is an
exponential tilt, ``rate = exp(a[source] + b[length class])``, cut at the most copies
allowed. Newton's method finds ``b`` on the convex dual; each iteration is one Spark
job over one row per source, which also solves that source's ``a``. Only sums over the
few length classes reach the driver.

Rates become whole copies by carrying the rounding error from document to document
inside small groups, so a source's words miss its target by a few words a group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import WORD, read_documents, saved
from tallyspark.operators.ranking import global_positions

MOST_COPIES = 3
#: Length classes: under 4 words, under 16, and so on; the last is open.
CLASSES = 8
#: How firmly the length profile is held: smaller is firmer. Sources come first.
SLACK = 0.05
#: Documents of a source that share one carried rounding error.
GROUP = 2000


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: str) -> Column:
    """A key that keeps a NULL source apart from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def source_targets(sources: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """Add ``target``: the words to take from each source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share the sum
    of ``source_size``. A target stops at ``most`` times the source's size and the rest
    goes to the others by weight, until none is above.
    """
    placed = global_positions(sources, [F.col("source").asc_nulls_last()])
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    placed = saved(sources.sparkSession, placed.withColumn(
        "weight", cycle[((F.col("pos") - 1) % len(weights)).cast("int")]), "sources")
    limit, unit, full = most * F.col("source_size"), 0.0, -1
    while True:
        # Words for a weight of 1, given the sources that are full at the last value.
        at_limit = F.col("weight") * unit > limit
        found = placed.agg(F.sum("source_size").alias("all"), F.sum(F.when(at_limit, limit)).alias("taken"),
                           F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
                           F.count(F.when(at_limit, 1)).alias("full")).first()
        if found["full"] == full or not found["open"]:
            break
        full, unit = found["full"], (found["all"] - (found["taken"] or 0)) / found["open"]
    return placed.withColumn("target", F.least(F.col("weight") * unit, limit.cast("double"))).drop("pos", "weight")


def _tilt(words: np.ndarray, target: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rates by source and length class that meet each target, and which are below the cut."""
    sizes = words.sum(1)
    a = np.log(np.maximum(target, 1e-9) / np.maximum((words * np.exp(b)).sum(1), 1e-9))
    for _ in range(60):
        rates = np.exp(np.minimum(a[:, None] + b, np.log(most)))
        free = a[:, None] + b < np.log(most)
        short, slope = target - (rates * words).sum(1), (rates * words * free).sum(1)
        if (np.abs(short) <= 1e-9 * np.maximum(sizes, 1)).all():
            break
        # Where all classes are cut, the target is the limit itself and is met.
        a = a + np.clip(np.where(slope > 0, short / np.where(slope > 0, slope, 1), 0), -1, 1)
    return rates, free


def balanced_rates(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``rates``, one per length class, to sources with ``class_words`` and ``target``."""
    spark = sources.sparkSession
    whole = sources.agg(F.sum("target").alias("target"), *(
        F.sum(F.col("class_words")[k]).alias(f"c{k}") for k in range(CLASSES))).first()
    profile = np.array([float(whole[f"c{k}"] or 0) for k in range(CLASSES)])
    wanted = profile / max(profile.sum(), 1) * (whole["target"] or 0)
    b = np.zeros(CLASSES)

    def sums(b):
        def add_up(frames):
            total = np.zeros((CLASSES + 1, CLASSES))
            for frame in frames:
                words, target = np.array(frame["class_words"].tolist(), float).reshape(-1, CLASSES), frame["target"]
                rates, free = _tilt(words, target.to_numpy(float), b, most)
                taken, moving = rates * words, rates * words * free
                total[0] += taken.sum(0)
                # What a class gains, its source's other classes lose.
                total[1:] += np.diag(moving.sum(0)) - moving.T @ (moving / np.maximum(moving.sum(1), 1e-9)[:, None])
            yield pd.DataFrame({"at": range(total.size), "value": total.ravel()})

        rows = sources.select("class_words", "target").mapInPandas(add_up, "at int, value double")
        found = {r["at"]: r["value"] for r in rows.groupBy("at").agg(F.sum("value").alias("value")).collect()}
        return np.array([found.get(i, 0.0) for i in range((CLASSES + 1) * CLASSES)]).reshape(-1, CLASSES)

    for _ in range(25):
        total = sums(b)
        gradient = wanted - total[0] - SLACK * wanted * b
        if np.abs(gradient).sum() <= 1e-4 * max(wanted.sum(), 1):
            break
        curve = total[1:] + np.diag(SLACK * wanted + 1e-6 * max(wanted.sum(), 1))
        b = b + np.clip(np.linalg.solve(curve, gradient), -1, 1)

    def with_rates(frames):
        for frame in frames:
            words = np.array(frame["class_words"].tolist(), float).reshape(-1, CLASSES)
            yield frame.assign(rates=list(_tilt(words, frame["target"].to_numpy(float), b, most)[0]))

    return saved(spark, sources.mapInPandas(with_rates, sources.withColumn(
        "rates", F.col("class_words").cast("array<double>")).schema), "rates")


def _whole_copies(frame: pd.DataFrame, most: int) -> pd.DataFrame:
    """Round ``rate`` to ``copies``, carrying the error from longer to shorter documents."""
    frame = frame.sort_values(["size", "mixed"], ascending=[False, True], kind="stable")
    carried, copies = 0.0, []
    for size, rows, rate in frame[["size", "n_rows", "rate"]].itertuples(index=False):
        words = size * rows
        taken = min(most, max(0, int((rate * words + carried) / words + 0.5)))
        carried += (rate - taken) * words
        copies.append(taken)
    return frame.assign(copies=copies)


def mix_plan(docs: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    One row per distinct (doc_id, source, size), with ``n_rows`` counting repeats, which
    share one decision. Columns: ``size`` in words, ``source_size``, ``target`` of the
    source, ``copies``. Documents without words are taken once and count for nothing.
    The result depends on the rows alone, so reruns agree.
    """
    spark = docs.sparkSession
    length = F.least(F.floor(F.log2(F.greatest("size", F.lit(1)).cast("double")) / 2), F.lit(CLASSES - 1)).cast("int")
    sized = saved(spark, docs.select("doc_id", "source", n_words().alias("size")).withColumn("class", length), "sizes")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows"),
        F.array(*(F.coalesce(F.sum(F.when(F.col("class") == k, F.col("size"))), F.lit(0)) for k in range(CLASSES)))
        .alias("class_words"))
    rated = balanced_rates(source_targets(sources, weights, most), most)
    rated = rated.select(_source_key("source").alias("key"), "source_size", "source_rows", "target", "rates")
    rows = (sized.withColumn("key", _source_key("source")).join(rated, "key")
            .withColumn("rate", F.col("rates")[F.col("class")]).drop("rates", "class")
            .withColumn("mixed", F.xxhash64("doc_id", "size"))
            .withColumn("share", F.pmod(F.xxhash64("mixed"), F.ceil(F.col("source_rows") / GROUP))))
    names = ["doc_id", "source", "key", "size", "source_size", "target", "rate", "mixed", "share"]
    rows = rows.groupBy(*names).agg(F.count("*").alias("n_rows"))
    some = rows.where("size > 0")
    rounded = some.groupBy("key", "share").applyInPandas(
        lambda frame: _whole_copies(frame, most), some.withColumn("copies", F.lit(0).cast("long")).schema)
    return (rounded.unionByName(rows.where("size = 0").withColumn("copies", F.lit(1).cast("long")))
            .drop("rate", "mixed", "share"))


def mixed(docs: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as the plan says."""
    plan = saved(docs.sparkSession, mix_plan(docs, weights, most), "mix").select(
        F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("size").alias("_size"), "copies")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (_source_key("source") == F.col("_key")) & (n_words() == F.col("_size"))
    names = [docs[c] for c in docs.columns]
    return (docs.join(plan.where("copies > 0").withColumnRenamed("copies", "_copies"), same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(names))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table with source weights 1, 2, 3 in turn."""
    plan = mix_plan(read_documents(spark, tables_dir), (1, 2, 3))
    plan = plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
