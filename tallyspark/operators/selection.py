"""Exact order statistics of large columns without sorting them.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
and a global sort shuffles the whole column. Instead a mergeable quantile sketch
brackets each target position k by two values, and one pass counts the rows below,
inside and above each bracket. A bracket of few rows has its distinct values counted
in that pass, which gives the value at k: two scans in all. Inside a wider one, rows
fall into equal-width buckets (partial-aggregated counts, minimum and maximum per
bucket), and the bucket that holds position k is the window of the next pass. The
sketch only guides: a position outside its bracket is found in the passes that follow. Each pass is a scan plus an aggregate of at most
windows x buckets rows; only one row per window reaches the driver. A value
that holds a third of all rows is one bucket with one distinct value and is
resolved at once.

``grouped_quantiles`` does the same for any number of groups, with nothing per group
on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F, types as T

BUCKETS = 1024
EXACT_ROWS = 200_000   # a window this small is resolved by counting its distinct values
#: Size parameter of the quantile sketch, and a rank error that it hardly ever exceeds.
SKETCH_SIZE, SKETCH_ERROR = 8192, 0.001


@dataclass
class _Window:
    k: int            # 1-based target position
    lo: object        # least value in the window
    hi: object        # greatest value in the window
    below: int        # values smaller than lo
    rows: int         # values inside the window
    value: object = None
    done: bool = False
    open: bool = False  # rows outside lo and hi are counted too, and ``rows`` is an estimate

    @property
    def shape(self) -> tuple:
        """What targets of one window share; few rows or a single value are counted exactly."""
        return self.lo, self.hi, self.rows <= EXACT_ROWS or self.lo == self.hi, self.open


def bounds_and_sketch(df: DataFrame, value: str) -> tuple:
    """Least and greatest value, number of rows, and a quantile sketch of ``value``, in one scan."""
    return tuple(df.agg(F.min(value), F.max(value), F.count(F.lit(1)),
                        F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(SKETCH_SIZE))).first())


def _bracketed(spark: SparkSession, windows: list[_Window], n: int, sketch: bytes, vtype: T.DataType) -> None:
    """Start each window at the values that the sketch finds a little below and above its position."""
    todo = [w for w in windows if not w.done]
    ranks = [min(1.0, max(0.0, w.k / n + side * SKETCH_ERROR)) for w in todo for side in (-1, 1)]
    found = spark.range(1).select(F.kll_sketch_get_quantile_double(
        F.lit(bytearray(sketch)), F.array(*map(F.lit, ranks))).cast(T.ArrayType(vtype))).first()[0]
    for i, w in enumerate(todo):
        w.lo, w.hi, w.open = found[2 * i], found[2 * i + 1], True
        w.rows = int(2 * SKETCH_ERROR * n)


def order_statistics(df: DataFrame, value: str, positions: Sequence[int], bounds: tuple | None = None) -> dict:
    """``{k: value}`` for 1-based ascending ``positions`` k of ``value``.

    ``df`` holds the non-NULL values; ``bounds`` is (min, max, count), with the sketch of
    ``bounds_and_sketch`` or without, when the caller already has them.
    """
    spark = df.sparkSession
    vtype = df.schema[value].dataType
    lo, hi, n, *sketch = bounds or bounds_and_sketch(df, value)
    windows = [_Window(k, lo, hi, 0, n, lo if lo == hi else None, lo == hi)
               for k in sorted(set(positions)) if 1 <= k <= n]
    if sketch and n > EXACT_ROWS and lo != hi:
        _bracketed(spark, windows, n, sketch[0], vtype)
    wschema = T.StructType([T.StructField("_wid", T.IntegerType()), T.StructField("_lo", vtype),
                            T.StructField("_hi", vtype), T.StructField("_exact", T.BooleanType()),
                            T.StructField("_open", T.BooleanType())])
    base = df.select(F.col(value).alias("_v"), F.lit(0).alias("_c"))

    # Every pass settles a window, narrows it or marks it for exact counting, so this ends.
    while todo := [w for w in windows if not w.done]:
        # Targets inside the same value window share one histogram.
        shared: dict[tuple, int] = {}
        for w in todo:
            shared.setdefault(w.shape, len(shared))
        wrows = [(wid, *shape) for shape, wid in shared.items()]
        wdf = spark.createDataFrame(wrows, wschema).withColumn("_c", F.lit(0))
        inside = (base.join(F.broadcast(wdf), "_c")
                  .filter(F.col("_open") | (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))
        side = F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)
        inside = inside.withColumn("_side", side)
        span = F.col("_hi").cast("double") - F.col("_lo").cast("double")
        frac = (F.col("_v").cast("double") - F.col("_lo").cast("double")) / span
        bucket = F.when(F.col("_exact") | (F.col("_side") != 0), F.lit(None)).otherwise(
            F.least(F.lit(BUCKETS - 1), F.floor(frac * BUCKETS)).cast("long"))
        # In exact mode the value itself is the bucket: min = max = the value.
        hist = (inside.groupBy("_wid", "_side", bucket.alias("_b"),
                               F.when(F.col("_exact") & (F.col("_side") == 0), F.col("_v")).alias("_ev"))
                .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_bmin"),
                     F.max("_v").alias("_bmax")))
        order = Window.partitionBy("_wid").orderBy("_bmin")
        hist = hist.withColumn(
            "_before", F.coalesce(F.sum("_cnt").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)))
        wanted = [(i, shared[w.shape], w.k - w.below)
                  for i, w in enumerate(windows) if not w.done]
        targets = spark.createDataFrame(wanted, "_tid int, _wid int, _rel long")
        chosen = (hist.join(F.broadcast(targets), "_wid")
                  .filter((F.col("_before") < F.col("_rel"))
                          & (F.col("_rel") <= F.col("_before") + F.col("_cnt")))
                  .select("_tid", "_before", "_cnt", "_bmin", "_bmax").collect())
        for r in chosen:
            w = windows[r["_tid"]]
            lo, hi, rows, below = r["_bmin"], r["_bmax"], r["_cnt"], w.below + r["_before"]
            if lo == hi:
                w.value, w.done = lo, True
            elif not w.open and (lo, hi, rows) == (w.lo, w.hi, w.rows):
                w.rows = 0  # no progress in floating point: count distinct values next
            else:
                w.lo, w.hi, w.rows, w.below, w.open = lo, hi, rows, below, False
    return {w.k: w.value for w in windows}


def interpolation_positions(m: int, p: float) -> tuple[int, int, float]:
    """1-based positions around h = (m-1)p and the fraction between them."""
    h = (m - 1) * p
    f = int(h // 1)
    return f + 1, min(f + 2, m), h - f


def interpolate(stats: dict, m: int, p: float):
    """Linear interpolation v[f] + (h - f)(v[f+1] - v[f]) from order statistics.

    Decimal values interpolate exactly in decimal arithmetic (the fraction of
    a quartile position is exact in binary), so a quartile that falls on a
    half cent stays exactly on it; other values interpolate as doubles.
    """
    if m <= 0:
        return None
    a, b, frac = interpolation_positions(m, p)
    lo, hi = stats[a], stats[b]
    if isinstance(lo, Decimal):
        return lo + Decimal(frac) * (hi - lo)
    lo, hi = float(lo), float(hi)
    return lo + frac * (hi - lo)


def exact_quantiles(df: DataFrame, value: str, ps: Sequence[float], bounds: tuple | None = None) -> dict:
    """``{p: quantile}`` by linear interpolation; ``bounds`` as for ``order_statistics``."""
    bounds = bounds or bounds_and_sketch(df, value)
    positions = [k for p in ps for k in interpolation_positions(bounds[2], p)[:2]]
    stats = order_statistics(df, value, positions, bounds)
    return {p: interpolate(stats, bounds[2], p) for p in ps}


def grouped_quantiles(df: DataFrame, value: str, ps: Sequence[float], keys: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles per group: ``keys`` and one double ``q0``, ``q1``, ... per p.

    Distinct values are counted per group and sorted by range over all partitions, so a
    group of any size is spread out; running counts then tell which values hold the
    wanted positions. NULL keys form their own groups.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per group and partition: few even for a group that fills many partitions.
    of_group = Window.partitionBy(*keys)
    shares = placed.groupBy("_part", *keys).agg(F.sum("_n").alias("_share"))
    shares = shares.select(
        F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.sum("_share").over(of_group).alias("_m"),
        (F.sum("_share").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_share")).alias("_earlier"))
    same = [placed["_part"] == shares["_p"], *[placed[k].eqNullSafe(shares[f"_k{i}"]) for i, k in enumerate(keys)]]
    inside = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(shares, same).withColumn("_upto", F.col("_earlier") + F.sum("_n").over(inside))

    def at(position):
        return F.max(F.when((position <= F.col("_upto")) & (position > F.col("_upto") - F.col("_n")), F.col("_v")))

    wanted, found = [F.max("_m").alias("_m")], []
    for i, p in enumerate(ps):
        place = (F.col("_m") - 1) * F.lit(float(p))
        wanted += [at(F.floor(place) + 1).alias(f"_a{i}"), at(F.least(F.floor(place) + 2, "_m")).alias(f"_b{i}")]
        share, low, high = place - F.floor(place), F.col(f"_a{i}"), F.col(f"_b{i}")
        if isinstance(df.schema[value].dataType, T.DecimalType):
            share = share.cast("decimal(9,8)")  # a quartile's share is exact
        found.append((low + share * (high - low)).cast("double").alias(f"q{i}"))
    return ranked.groupBy(*keys).agg(*wanted).select(*keys, *found)
