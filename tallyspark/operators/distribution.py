"""Distribution statistics of an amount column.

Moments come from one aggregate (Spark's numerically stable central-moment
aggregates, bias-corrected here). Quantiles are exact and linearly
interpolated, found by ``selection.order_statistics`` without a global sort.
Only one-row statistics reach the driver; the binning of rows happens on the
executors with those statistics as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tallyspark.operators.selection import bounds_and_sketch, exact_quantiles, grouped_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def quantile_table(values: DataFrame, col: str = "amount", ps: Sequence[float] = QUARTILES) -> DataFrame:
    """One row per p with the exact quantile, plus a NULL-p row holding the IQR.

    The IQR row is the 0.75 quantile minus the 0.25 quantile. No rows when
    there are no values.
    """
    spark = values.sparkSession
    bounds = tuple(values.agg(F.min(col), F.max(col), F.count(F.lit(1))).first())
    schema = "p double, value double"
    if not bounds[2]:
        return spark.createDataFrame([], schema)
    q = exact_quantiles(values, col, ps, bounds=bounds)
    rows = [(float(p), float(q[p])) for p in ps]
    if 0.25 in ps and 0.75 in ps:
        rows.append((None, float(q[0.75] - q[0.25])))
    return spark.createDataFrame(rows, schema)


def _skew(m: Column, g1: Column, constant: Column) -> Column:
    corrected = g1 * F.sqrt(m * (m - 1)) / (m - 2)
    return F.when(m < 3, F.lit(None)).when(constant, F.lit(0.0)).otherwise(corrected)


def _kurt(m: Column, g2: Column, constant: Column) -> Column:
    corrected = ((m + 1) * g2 + 6) * (m - 1) / ((m - 2) * (m - 3))
    return F.when(m < 4, F.lit(None)).when(constant, F.lit(0.0)).otherwise(corrected)


def moments(values: DataFrame, col: str = "amount", keys: Sequence[str] = (),
            extra: Sequence = ()) -> DataFrame:
    """m, mean, sample std and variance, min, max, G1 and G2 per group, unrounded.

    NULL values are skipped; ``extra`` adds aggregates computed in the same pass.
    """
    x = F.col(col)
    agg = values.groupBy(*keys).agg(
        *extra, F.count(x).alias("m"), F.avg(x).alias("mean_exact"),
        F.stddev_samp(x).alias("std"), F.var_samp(x).alias("variance"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"))
    m = F.col("m").cast("double")
    constant = F.col("min") == F.col("max")
    return (agg.withColumn("skewness", _skew(m, F.col("g1"), constant).cast("double"))
            .withColumn("kurtosis", _kurt(m, F.col("g2"), constant).cast("double"))
            .drop("g1", "g2"))


def amount_shape(values: DataFrame, col: str = "amount") -> DataFrame:
    """Bias-corrected skewness and excess kurtosis, with the value count."""
    return moments(values, col).select("m", "skewness", "kurtosis")


def amount_summary(lines: DataFrame, col: str = "amount") -> DataFrame:
    """Twelve statistics: count counts every line, the rest the non-NULL values.

    mean, std, quartiles, IQR and variance are rounded to 2 places and the
    moments to 4, halves to even; min and max stay exact.
    """
    spark = lines.sparkSession
    values = lines.filter(F.col(col).isNotNull())
    # The moment aggregates skip NULLs, so one pass over all lines also counts them.
    stats = moments(lines.withColumn("_line", F.lit(1)), col, extra=[F.count("_line").alias("lines"), F.sum(col).alias("total")]).first()
    count = stats["lines"]
    m = stats["m"]
    q = exact_quantiles(values, col, QUARTILES, bounds=(stats["min"], stats["max"], m)) \
        if m else dict.fromkeys(QUARTILES)
    q1, med, q3 = (q[p] for p in QUARTILES)
    iqr = None if q1 is None else q3 - q1
    mean = _half_even(stats["total"] / m) if m else None
    row = (count, mean, stats["std"], stats["min"], _half_even(q1), _half_even(med),
           _half_even(q3), stats["max"], stats["skewness"], stats["kurtosis"], _half_even(iqr),
           stats["variance"])
    raw = spark.createDataFrame([row], T.StructType([
        T.StructField("count", T.LongType()), T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()), T.StructField("min", values.schema[col].dataType),
        T.StructField("q1", T.DoubleType()), T.StructField("median", T.DoubleType()),
        T.StructField("q3", T.DoubleType()), T.StructField("max", values.schema[col].dataType),
        T.StructField("skewness", T.DoubleType()), T.StructField("kurtosis", T.DoubleType()),
        T.StructField("iqr", T.DoubleType()), T.StructField("variance", T.DoubleType())]))
    two = ["std", "variance"]
    four = ["skewness", "kurtosis"]
    return raw.select(*[
        F.bround(F.col(c), 2).cast("double").alias(c) if c in two
        else F.bround(F.col(c), 4).alias(c) if c in four else F.col(c)
        for c in raw.columns])


def _half_even(v, places: int = 2):
    """Round to ``places`` with halves to even; exact for decimals."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))
    return float(round(Decimal(repr(v)), places))


def histogram(values: DataFrame, col: str = "amount", bins: int = 25) -> DataFrame:
    """Equal-width bins from min to max; the last bin also takes the maximum.

    Constant input widens the range by 0.5 each way. Empty bins are kept.
    """
    spark = values.sparkSession
    s = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                   F.count(F.lit(1)).alias("m")).first()
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not s["m"]:
        return spark.createDataFrame([], schema)
    lo, hi, m = float(s["lo"]), float(s["hi"]), s["m"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col(col).cast("double")
    guess = F.floor((v - F.lit(lo)) / F.lit(width))
    # Move the guess so that edge(b) <= v < edge(b + 1) holds for the edges as computed.
    low_fix = F.when(v < F.lit(lo) + guess * F.lit(width), guess - 1).otherwise(guess)
    fixed = F.when(v >= F.lit(lo) + (low_fix + 1) * F.lit(width), low_fix + 1).otherwise(low_fix)
    b = (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                         (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count"))
            .withColumn("density", F.col("count") / F.lit(m * width)))


def normal_fit(values: DataFrame, col: str = "amount", points: int = 200,
               pad: float = 500.0) -> DataFrame:
    """Normal density with the sample mean and std on ``points`` even x values.

    x runs from min - pad to max + pad inclusive; three marker rows sit at the
    mean and one deviation either side. No rows when m < 2 or std = 0.
    """
    stats = values.agg(F.count(F.col(col)).alias("m"), F.avg(F.col(col).cast("double")).alias("u"),
                       F.stddev_samp(F.col(col).cast("double")).alias("s"),
                       F.min(F.col(col).cast("double")).alias("lo"),
                       F.max(F.col(col).cast("double")).alias("hi"))
    stats = stats.filter((F.col("m") >= 2) & (F.col("s") > 0))

    def density(x: Column) -> Column:
        z = (x - F.col("u")) / F.col("s")
        return F.exp(-(z * z) / 2) / (F.col("s") * F.lit(math.sqrt(2 * math.pi)))

    start = F.col("lo") - F.lit(pad)
    stop = F.col("hi") + F.lit(pad)
    step = (stop - start) / F.lit(points - 1)
    curve = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.when(F.col("point") == points, stop).otherwise(start + (F.col("point") - 1) * step)
    curve = curve.select(F.lit("curve").alias("kind"), F.col("point").cast("int").alias("point"),
                         x.alias("x"), "u", "s")
    marks = stats.select(F.explode(F.array(
        F.struct(F.lit("mean").alias("kind"), F.col("u").alias("x")),
        F.struct(F.lit("mean-std").alias("kind"), (F.col("u") - F.col("s")).alias("x")),
        F.struct(F.lit("mean+std").alias("kind"), (F.col("u") + F.col("s")).alias("x")))).alias("mk"),
        "u", "s")
    marks = marks.select(F.col("mk.kind").alias("kind"), F.lit(None).cast("int").alias("point"),
                         F.col("mk.x").alias("x"), "u", "s")
    both = curve.unionByName(marks)
    return both.select("kind", "point", "x", density(F.col("x")).alias("density"))


def box_plot_figures(values: DataFrame, col: str = "amount", whis: float = 1.5) -> dict | None:
    """Quartiles, fences, whisker ends and extremes as a dict; None without values.

    On a decimal column the figures are exact decimals, so comparing an amount
    with a fence is exact; an amount equal to a fence is inside.
    """
    bounds = bounds_and_sketch(values, col)
    least, greatest, m = bounds[:3]
    if not m:
        return None
    q = exact_quantiles(values, col, QUARTILES, bounds)
    q1, med, q3 = (q[p] for p in QUARTILES)
    exact = isinstance(q1, Decimal)
    k = Decimal(repr(whis)) if exact else whis
    iqr = q3 - q1
    lf, uf = q1 - k * iqr, q3 + k * iqr
    w = values.agg(F.min(F.when(F.col(col) >= F.lit(lf), F.col(col))).alias("lw"),
                   F.max(F.when(F.col(col) <= F.lit(uf), F.col(col))).alias("uw")).first()
    lw = q1 if w["lw"] is None else min(q1, w["lw"])
    uw = q3 if w["uw"] is None else max(q3, w["uw"])
    return {"q1": q1, "median": med, "q3": q3, "iqr": iqr, "lower_fence": lf, "upper_fence": uf,
            "lower_whisker": lw, "upper_whisker": uw, "min": least, "max": greatest}


BOX_PLOT_COLUMNS = ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    "lower_whisker", "upper_whisker", "min", "max"]


def box_plot_stats(values: DataFrame, col: str = "amount", whis: float = 1.5,
                   figures: dict | None = None) -> DataFrame:
    """The box-plot figures as one row; ``figures`` reuses ones already computed."""
    spark = values.sparkSession
    schema = ", ".join(f"{c} double" for c in BOX_PLOT_COLUMNS)
    fig = figures if figures is not None else box_plot_figures(values, col, whis)
    rows = [] if fig is None else [tuple(float(fig[c]) for c in BOX_PLOT_COLUMNS)]
    return spark.createDataFrame(rows, schema)


def box_plot_outliers(values: DataFrame, col: str = "amount", whis: float = 1.5,
                      figures: dict | None = None) -> DataFrame:
    """Rows strictly outside the fences, each tagged 'low' or 'high'."""
    fig = figures if figures is not None else box_plot_figures(values, col, whis)
    if fig is None:
        return values.withColumn("side", F.lit(None).cast("string")).limit(0)
    v = F.col(col)
    side = F.when(v < F.lit(fig["lower_fence"]), F.lit("low")) \
        .when(v > F.lit(fig["upper_fence"]), F.lit("high"))
    return values.withColumn("side", side).filter(F.col("side").isNotNull())


def grouped_summary(lines: DataFrame, keys: Sequence[str], col: str = "amount") -> DataFrame:
    """Per group: lines, m, mean, std, exact quartiles, min and max, unrounded.

    Groups may be few and large or very many. NULL keys form their own groups.
    """
    keys = list(keys)
    x = F.col(col).cast("double")
    base = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.col(col)).alias("m"),
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    quartiles = grouped_quantiles(lines, col, QUARTILES, keys).toDF(
        *[f"_q{i}" for i in range(len(keys))], "q1", "median", "q3")
    cond = [base[k].eqNullSafe(quartiles[f"_q{i}"]) for i, k in enumerate(keys)]
    out = base.join(quartiles, cond, "left")
    return out.select(*[base[k] for k in keys], "lines", "m", "mean", "std",
                      "q1", "median", "q3", "min", "max")


def approx_quantiles(values: DataFrame, col: str = "amount",
                     ps: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     eps: float = 0.001) -> DataFrame:
    """Approximate quantiles with rank error well inside ``eps`` x m.

    ``percentile_approx`` is a mergeable sketch whose rank error is at most
    m / accuracy; accuracy is set to ten times 1 / eps.
    """
    accuracy = int(math.ceil(10 / eps))
    arr = values.agg(F.percentile_approx(col, list(ps), accuracy).alias("qs"))
    return arr.filter(F.col("qs").isNotNull()).select(F.posexplode("qs").alias("i", "value")) \
        .select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
                "value")


LOAD_AMOUNT_QUANTILES_SQL = """
WITH v AS (SELECT CAST(amount AS DOUBLE) AS x FROM payments
           WHERE txn_type = 'CREDIT' AND amount IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
             quantile_cont(x, 0.75) AS q3, count(*) AS m FROM v)
SELECT 0.25 AS p, q1 AS value FROM q WHERE m > 0
UNION ALL SELECT 0.5, q2 FROM q WHERE m > 0
UNION ALL SELECT 0.75, q3 FROM q WHERE m > 0
UNION ALL SELECT NULL, q3 - q1 FROM q WHERE m > 0
"""

LOAD_AMOUNT_SHAPE_SQL = """
SELECT count(amount) AS m,
       CASE WHEN count(amount) < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0.0
            ELSE skewness(CAST(amount AS DOUBLE)) END AS skewness,
       CASE WHEN count(amount) < 4 THEN NULL WHEN min(amount) = max(amount) THEN 0.0
            ELSE kurtosis(CAST(amount AS DOUBLE)) END AS kurtosis
FROM payments WHERE txn_type = 'CREDIT' AND amount IS NOT NULL
"""

CATEGORY_AMOUNT_SUMMARY_SQL = """
WITH l AS (SELECT narration, txn_type, count(*) AS lines, count(amount) AS m,
                  avg(CAST(amount AS DOUBLE)) AS mean, stddev_samp(CAST(amount AS DOUBLE)) AS std,
                  quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
                  quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3,
                  min(CAST(amount AS DOUBLE)) AS min, max(CAST(amount AS DOUBLE)) AS max
           FROM payments WHERE txn_type IN ('DEBIT', 'CREDIT') GROUP BY narration, txn_type)
SELECT * FROM l
"""

LOAD_AMOUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(amount AS DOUBLE) AS x FROM payments
           WHERE txn_type = 'CREDIT' AND amount IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             count(*) AS m FROM v),
w AS (SELECT lo, hi, m, (hi - lo) / 25 AS width FROM s WHERE m > 0),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bin, lo + range * width AS lower,
             lo + (range + 1) * width AS upper, m, width FROM w, range(25))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 25 AND x <= upper))) AS count,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 25 AND x <= upper)))
         / (m * width) AS density
FROM b
"""
