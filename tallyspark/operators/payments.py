"""Grouped summaries of a payments table.

Direction comes from ``txn_type`` compared exactly ('DEBIT', 'CREDIT'); text is
never trimmed or re-cased, so dirty variants such as 'Debit' or 'IMPS ' form
their own groups or add 0. Every aggregate runs as a partial aggregate before
the shuffle, so a hot account or rail collapses map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.functions.dates import month_start

DEBIT = "DEBIT"
CREDIT = "CREDIT"
# The four payment rails the category count reports on.
LISTED_CATEGORIES = ("UPI", "IMPS", "RTGS", "NEFT")
PAYMENT_COLUMNS = ["txn_time", "user_id", "amount", "narration", "txn_type", "txn_id"]


def filter_transactions(txns: DataFrame, txn_type: str | None = None,
                        narration: str | None = None) -> DataFrame:
    """Exact, case-sensitive equality filters joined by AND; None means any."""
    cond = F.lit(True)
    if txn_type is not None:
        cond = cond & (F.col("txn_type") == F.lit(txn_type))
    if narration is not None:
        cond = cond & (F.col("narration") == F.lit(narration))
    return txns.filter(cond)


def load_amounts(txns: DataFrame) -> DataFrame:
    """Credit ('load') lines with a non-NULL amount."""
    return filter_transactions(txns, txn_type=CREDIT).filter(F.col("amount").isNotNull())


def signed_part(kind: str) -> Column:
    """amount on lines of exactly this type, else 0; a NULL amount stays NULL."""
    return F.when(F.col("txn_type") == F.lit(kind), F.col("amount")).otherwise(F.lit(0))


def _type_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col("txn_type") == F.lit(DEBIT)).alias("debit_count"),
            F.count_if(F.col("txn_type") == F.lit(CREDIT)).alias("credit_count")]


def category_counts(txns: DataFrame, categories: Sequence[str] = LISTED_CATEGORIES) -> DataFrame:
    """Lines, debits and credits per listed rail; absent rails give no row."""
    return (txns.filter(F.col("narration").isin(list(categories)))
            .groupBy(F.col("narration").alias("transaction_category"))
            .agg(*_type_counts()))


def exact_mean(col: str, places: int = 2) -> Column:
    """Mean of a decimal column, rounded once from sum and count, halves away from zero.

    ``avg`` rounds to a few more places first, which can turn a value into a half.
    The column must have at most ``places`` places itself.
    """
    units = (F.sum(col) * 10 ** places).cast("decimal(38,0)")
    n = F.count(col).cast("decimal(20,0)")
    whole = F.floor((2 * F.abs(units) + n) / (2 * n))
    return F.when(n > 0, F.sign(units.cast("double")) * whole / 10 ** places).cast("double")


def category_summary(txns: DataFrame) -> DataFrame:
    """Counts plus mean (2 places, halves away from zero) and sum per narration."""
    return (txns.groupBy(F.col("narration").alias("transaction_category"))
            .agg(*_type_counts(),
                 exact_mean("amount").alias("avg_amount"),
                 F.sum("amount").alias("total_amount")))


def user_net_amounts(txns: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Total debit, total credit and net = debit minus credit per key.

    NULL keys form their own group; a sum is NULL only when every term is.
    """
    return (txns.groupBy(*keys)
            .agg(F.sum(signed_part(DEBIT)).alias("total_debit"),
                 F.sum(signed_part(CREDIT)).alias("total_credit"))
            .withColumn("net_amount", F.col("total_debit") - F.col("total_credit")))


def user_category_net_amounts(txns: DataFrame) -> DataFrame:
    return user_net_amounts(txns, keys=("user_id", "narration")).select(
        "user_id", "narration", "total_debit", "total_credit", "net_amount")


def dataset_profile(txns: DataFrame) -> DataFrame:
    """Line count, column count and first and last booking date."""
    return txns.agg(F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(txns.columns)).cast("int").alias("column_count"),
                    F.min(F.col("txn_time").cast("date")).alias("first_date"),
                    F.max(F.col("txn_time").cast("date")).alias("last_date"))


def distinct_users(txns: DataFrame) -> DataFrame:
    return txns.select("user_id").distinct()


def monthly_category_volume(txns: DataFrame) -> DataFrame:
    """Lines and amount total per (month, narration, txn_type)."""
    return (txns.filter(F.col("txn_time").isNotNull())
            .groupBy(month_start(F.col("txn_time")).alias("txn_month"), "narration", "txn_type")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total_amount")))


def monthly_flow_parts(txns: DataFrame) -> DataFrame:
    """Per (month, user): debit and credit totals; the mergeable partial of the flow."""
    zero = F.lit(0).cast("decimal(18,2)")
    return (txns.filter(F.col("txn_time").isNotNull())
            .groupBy(month_start(F.col("txn_time")).alias("txn_month"), "user_id")
            .agg(F.sum(F.when(F.col("txn_type") == F.lit(DEBIT), F.col("amount")).otherwise(zero))
                 .alias("debit_total"),
                 F.sum(F.when(F.col("txn_type") == F.lit(CREDIT), F.col("amount")).otherwise(zero))
                 .alias("credit_total")))


def monthly_net_flow_from_parts(parts: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(28,2)")
    return (parts.groupBy("txn_month")
            .agg(F.coalesce(F.sum("debit_total"), zero).cast("decimal(28,2)").alias("debit_total"),
                 F.coalesce(F.sum("credit_total"), zero).cast("decimal(28,2)").alias("credit_total"),
                 F.count("user_id").alias("active_users"))
            .withColumn("net", F.col("debit_total") - F.col("credit_total"))
            .select("txn_month", "debit_total", "credit_total", "net", "active_users"))


def monthly_net_flow(txns: DataFrame) -> DataFrame:
    """Per month: debit and credit totals of non-NULL amounts, net, active accounts.

    Grouping by (month, user) first makes the distinct count a plain count and
    keeps both steps partial-aggregated; NULL users add money but no account.
    """
    return monthly_net_flow_from_parts(monthly_flow_parts(txns))


CATEGORY_COUNTS_SQL = """
SELECT narration AS transaction_category, count(*) AS total_transactions,
       count(*) FILTER (WHERE txn_type = 'DEBIT') AS debit_count,
       count(*) FILTER (WHERE txn_type = 'CREDIT') AS credit_count
FROM payments WHERE narration IN ('UPI', 'IMPS', 'RTGS', 'NEFT')
GROUP BY narration
"""

CATEGORY_SUMMARY_SQL = """
SELECT narration AS transaction_category, count(*) AS total_transactions,
       count(*) FILTER (WHERE txn_type = 'DEBIT') AS debit_count,
       count(*) FILTER (WHERE txn_type = 'CREDIT') AS credit_count,
       CAST(round(avg(amount), 2) AS DOUBLE) AS avg_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM payments GROUP BY narration
"""

USER_NET_AMOUNTS_SQL = """
SELECT user_id,
       CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_debit,
       CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_credit,
       CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END)
          - sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(29,2)) AS net_amount
FROM payments GROUP BY user_id
"""

USER_CATEGORY_NET_AMOUNTS_SQL = """
SELECT user_id, narration,
       CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_debit,
       CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_credit,
       CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END)
          - sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(29,2)) AS net_amount
FROM payments GROUP BY user_id, narration
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       CAST(min(txn_time) AS DATE) AS first_date, CAST(max(txn_time) AS DATE) AS last_date
FROM payments
"""

DISTINCT_USERS_SQL = "SELECT DISTINCT user_id FROM payments"

MONTHLY_CATEGORY_VOLUME_SQL = """
SELECT CAST(date_trunc('month', txn_time) AS DATE) AS txn_month, narration, txn_type,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM payments WHERE txn_time IS NOT NULL GROUP BY ALL
"""

MONTHLY_NET_FLOW_SQL = """
SELECT CAST(date_trunc('month', txn_time) AS DATE) AS txn_month,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'DEBIT'), 0) AS DECIMAL(28,2)) AS debit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'CREDIT'), 0) AS DECIMAL(28,2)) AS credit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE txn_type = 'DEBIT'), 0)
          - coalesce(sum(amount) FILTER (WHERE txn_type = 'CREDIT'), 0) AS DECIMAL(29,2)) AS net,
       count(DISTINCT user_id) AS active_users
FROM payments WHERE txn_time IS NOT NULL GROUP BY 1
"""


# The payment rails and directions the export is expected to use.
KNOWN_RAILS = ("UPI", "IMPS", "NEFT", "RTGS", "IFT")
KNOWN_DIRECTIONS = (DEBIT, CREDIT)


def repeated_payment_lines(txns: DataFrame) -> DataFrame:
    """Lines that occur more than once with all six values equal, with their copies."""
    return (txns.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def off_vocabulary_values(txns: DataFrame) -> DataFrame:
    """Narration and txn_type values outside the known vocabulary, with line counts.

    Values are compared exactly, so case and white-space variants are
    reported; NULL is reported as its own value.
    """
    def report(col: str, known) -> DataFrame:
        return (txns.filter(~F.coalesce(F.col(col).isin(list(known)), F.lit(False)))
                .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("lines"))
                .select(F.lit(col).alias("column"), "value", "lines"))
    return report("narration", KNOWN_RAILS).unionByName(report("txn_type", KNOWN_DIRECTIONS))


REPEATED_PAYMENT_LINES_SQL = """
SELECT txn_time, user_id, amount, narration, txn_type, txn_id, count(*) AS copies
FROM payments GROUP BY ALL HAVING count(*) > 1
"""

OFF_VOCABULARY_VALUES_SQL = """
SELECT 'narration' AS "column", narration AS value, count(*) AS lines FROM payments
WHERE narration IS NULL OR narration NOT IN ('UPI', 'IMPS', 'NEFT', 'RTGS', 'IFT') GROUP BY narration
UNION ALL
SELECT 'txn_type', txn_type, count(*) FROM payments
WHERE txn_type IS NULL OR txn_type NOT IN ('DEBIT', 'CREDIT') GROUP BY txn_type
"""
