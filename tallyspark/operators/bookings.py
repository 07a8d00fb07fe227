"""When payment lines were booked, and what back-dated ones changed.

A payment line is stamped with the day it counts for (``txn_time``). The export that first
delivered it tells when it was booked: exports cover ranges of ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.functions.dates import month_start
from tallyspark.operators.payments import CREDIT, DEBIT

#: Up to this many exports (some 30 MB) are sent to every task; more are joined by shuffle.
BROADCAST_EXPORTS = 200_000


def with_export_time(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``exported_at``, the time of the earliest export that covers the line; NULL if none does.

    Ranges of ``txn_id`` are looked up by equality of bins as wide as an average range. All
    ranges together then cross at most three bins each on average, and a line meets only the
    exports of its own bin.
    """
    spans = (exports.where("first_txn_id <= last_txn_id").groupBy("first_txn_id", "last_txn_id")
             .agg(F.min("exported_at").alias("exported_at")))
    width = F.col("last_txn_id").cast("decimal(38,0)") - F.col("first_txn_id") + 1
    n, total = spans.agg(F.count(F.lit(1)), F.sum(width)).first()
    if not n:
        return lines.withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    step = -(-int(total) // n)
    reached = F.explode(F.sequence(F.expr(f"first_txn_id div {step}L"), F.expr(f"last_txn_id div {step}L")))
    bins = (spans.select(reached.alias("_bin"), F.struct("exported_at", "first_txn_id", "last_txn_id").alias("_span"))
            .groupBy("_bin").agg(F.sort_array(F.collect_list("_span")).alias("_spans")))
    if n <= BROADCAST_EXPORTS:
        bins = F.broadcast(bins)
    covering = F.filter("_spans", lambda s: F.col("txn_id").between(s["first_txn_id"], s["last_txn_id"]))
    return (lines.withColumn("_bin", F.expr(f"txn_id div {step}L")).join(bins, "_bin", "left")
            .withColumn("exported_at", F.get(covering, F.lit(0))["exported_at"]).drop("_bin", "_spans"))


def backdated_payment_lines(txns: DataFrame, exports: DataFrame) -> DataFrame:
    """Lines stamped with an earlier day than they were booked on, with ``days_back``."""
    booked = with_export_time(txns.where("txn_time IS NOT NULL"), exports)
    days = F.datediff(F.col("exported_at").cast("date"), F.col("txn_time").cast("date"))
    return booked.withColumn("days_back", days).where("days_back > 0").select(*txns.columns, "exported_at", "days_back")


def restated_months(txns: DataFrame, exports: DataFrame) -> DataFrame:
    """Months with lines booked after their end: totals of the lines in time, and of all.

    Lines in no export count as booked in time. Grouping by month and account first makes
    the numbers of accounts plain counts.
    """
    booked = with_export_time(txns.where("txn_time IS NOT NULL"), exports)
    booked = booked.withColumn("txn_month", month_start(F.col("txn_time"))).withColumn(
        "_late", F.coalesce(month_start(F.col("exported_at")) > F.col("txn_month"), F.lit(False)))

    def amounts(kind: str, counted: Column) -> Column:
        return F.sum(F.when((F.col("txn_type") == kind) & counted, F.col("amount")))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)").alias(name)

    sets = {"closed": ~F.col("_late"), "final": F.lit(True)}
    sums = [amounts(kind, counted).alias(f"{name}_{column}") for name, counted in sets.items()
            for kind, column in ((DEBIT, "debit_total"), (CREDIT, "credit_total"))]
    parts = booked.groupBy("txn_month", "user_id").agg(
        F.count_if("_late").alias("late_lines"), F.bool_or(~F.col("_late")).alias("_in_time"), *sums)
    months = parts.groupBy("txn_month").agg(
        F.sum("late_lines").alias("late_lines"), *[total(f"{name}_{column}") for name in sets for column in ("debit_total", "credit_total")],
        F.count(F.when(F.col("_in_time"), F.col("user_id"))).alias("closed_active_users"),
        F.count("user_id").alias("final_active_users"))
    figures = [c for name in sets for c in (
        F.col(f"{name}_debit_total"), F.col(f"{name}_credit_total"),
        (F.col(f"{name}_debit_total") - F.col(f"{name}_credit_total")).alias(f"{name}_net"), F.col(f"{name}_active_users"))]
    return months.where("late_lines > 0").select("txn_month", "late_lines", *figures)


_BOOKED_SQL = """
WITH b AS (
  SELECT p.*, e.exported_at FROM (SELECT *, row_number() OVER () AS line FROM payments) p
  LEFT JOIN payment_exports e ON p.txn_id BETWEEN e.first_txn_id AND e.last_txn_id
  WHERE txn_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY exported_at) = 1)
"""

BACKDATED_PAYMENT_LINES_SQL = _BOOKED_SQL + """
SELECT txn_time, user_id, amount, narration, txn_type, txn_id, exported_at,
       CAST(date_diff('day', CAST(txn_time AS DATE), CAST(exported_at AS DATE)) AS INTEGER) AS days_back
FROM b WHERE CAST(txn_time AS DATE) < CAST(exported_at AS DATE)
"""

RESTATED_MONTHS_SQL = _BOOKED_SQL + """,
l AS (SELECT *, CAST(date_trunc('month', txn_time) AS DATE) AS txn_month,
             coalesce(date_trunc('month', exported_at) > date_trunc('month', txn_time), FALSE) AS late,
             CASE WHEN txn_type = 'DEBIT' THEN amount END AS debit,
             CASE WHEN txn_type = 'CREDIT' THEN amount END AS credit FROM b),
m AS (SELECT txn_month, count(*) FILTER (late) AS late_lines,
             coalesce(sum(debit) FILTER (NOT late), 0) AS cd, coalesce(sum(credit) FILTER (NOT late), 0) AS cc,
             count(DISTINCT user_id) FILTER (NOT late) AS cu,
             coalesce(sum(debit), 0) AS fd, coalesce(sum(credit), 0) AS fc, count(DISTINCT user_id) AS fu
      FROM l GROUP BY txn_month)
SELECT txn_month, late_lines,
       CAST(cd AS DECIMAL(28,2)) AS closed_debit_total, CAST(cc AS DECIMAL(28,2)) AS closed_credit_total,
       CAST(cd - cc AS DECIMAL(29,2)) AS closed_net, cu AS closed_active_users,
       CAST(fd AS DECIMAL(28,2)) AS final_debit_total, CAST(fc AS DECIMAL(28,2)) AS final_credit_total,
       CAST(fd - fc AS DECIMAL(29,2)) AS final_net, fu AS final_active_users
FROM m WHERE late_lines > 0
"""
