"""Monthly debit cohorts.

An account's cohort is the month of its first debit. Cohort work shuffles
twice: by account (first month, distinct active months) and by
(cohort, month) for the counts, both partial-aggregated. The grid's axes are
calendar months, so their size is bounded by the time span of the data, not
by its volume; they are built by exploding month sequences, never by pairing
rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from tallyspark.functions.dates import month_label, month_start, months_between_starts


def debit_lines(txns: DataFrame) -> DataFrame:
    """Debit lines with an account and a time, with their month."""
    return (txns.filter((F.col("txn_type") == F.lit("DEBIT")) & F.col("user_id").isNotNull()
                        & F.col("txn_time").isNotNull())
            .withColumn("txn_month", month_start(F.col("txn_time"))))


def user_cohorts(txns: DataFrame) -> DataFrame:
    return debit_lines(txns).groupBy("user_id").agg(F.min("txn_month").alias("cohort_month"))


def attach_cohort(events: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Inner many-to-one join adding each account's ``cohort_month``.

    The null-safe key keeps the join from reusing the cohorts' grouping, so both sides
    are shuffled for it and AQE can split an account with very many events.
    """
    members = cohorts.select(F.col("user_id").alias("_member"), "cohort_month")
    return events.join(members, events["user_id"].eqNullSafe(members["_member"])).drop("_member")


def cohort_events(events: DataFrame, cohorts: DataFrame, month: date) -> DataFrame:
    """Semi-join: the events of the accounts whose cohort is ``month``."""
    members = cohorts.filter(F.col("cohort_month") == F.lit(month)).select(F.col("user_id").alias("_member"))
    return events.join(members, events["user_id"].eqNullSafe(members["_member"]), "left_semi")


def debits_with_cohort(txns: DataFrame) -> DataFrame:
    return attach_cohort(debit_lines(txns), user_cohorts(txns)).select(
        "txn_id", "user_id", "txn_time", "amount", "txn_month", "cohort_month")


def user_months(txns: DataFrame) -> DataFrame:
    """Debit lines per (account, active month)."""
    return (debit_lines(txns).groupBy("user_id", F.col("txn_month").alias("active_month"))
            .agg(F.count(F.lit(1)).alias("debit_count")))


def activity_with_cohorts(months: DataFrame) -> DataFrame:
    """Attach each account's cohort (its least active month) to its active months.

    The (account, month) pairs are already aggregated, so the window over one
    account holds at most one row per calendar month, and the cohort needs no
    second scan or join.
    """
    return months.withColumn("cohort_month",
                             F.min("active_month").over(Window.partitionBy("user_id")))


def user_month_activity(txns: DataFrame) -> DataFrame:
    return activity_with_cohorts(user_months(txns)).select(
        "user_id", "active_month", "debit_count", "cohort_month")


def account_months(txns: DataFrame) -> DataFrame:
    """Per account: its cohort and the set of months with a debit.

    One shuffle by account; the month sets merge map-side and hold at most
    one entry per calendar month, so a hot account stays small.
    """
    return (debit_lines(txns).groupBy("user_id")
            .agg(F.min("txn_month").alias("cohort_month"),
                 F.collect_set("txn_month").alias("months")))


def cohort_active_users(txns: DataFrame) -> DataFrame:
    """Distinct active accounts per (cohort, month) with at least one account."""
    pairs = account_months(txns).select("cohort_month", F.explode("months").alias("active_month"))
    return pairs.groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("active_users"))


def cohort_grid_from_cells(cells: DataFrame, active_months: DataFrame | None = None) -> DataFrame:
    """Every cohort by every observed month: counts, 0 when idle, NULL before the cohort.

    ``cells`` holds (cohort_month, active_month, active_users) for non-empty
    cells. Every month with a debit has a cell, so the observed months, their
    span and the cohorts all come from the cells. Each cohort expands to the
    month sequence between the first and last observed month, and a semi-join
    keeps the observed ones (no gap filling).
    """
    if active_months is None:
        active_months = cells.select("active_month").distinct()
    span = active_months.agg(F.min("active_month").alias("first"),
                             F.max("active_month").alias("last")).first()
    if span["first"] is None:
        return cells.limit(0)
    cohorts = cells.select("cohort_month").distinct()
    seq = F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("INTERVAL 1 MONTH"))
    pairs = (cohorts.select("cohort_month", F.explode(seq).alias("active_month"))
             .join(active_months, "active_month", "left_semi"))
    grid = pairs.join(cells, ["cohort_month", "active_month"], "left")
    value = F.when(F.col("active_month") < F.col("cohort_month"), F.lit(None).cast("bigint")) \
        .otherwise(F.coalesce(F.col("active_users"), F.lit(0)))
    return grid.select("cohort_month", "active_month", value.alias("active_users"))


def observed_months(txns: DataFrame) -> DataFrame:
    return debit_lines(txns).select(F.col("txn_month").alias("active_month")).distinct()


def fixed_cells(txns: DataFrame) -> DataFrame:
    """The non-empty cohort cells, checkpointed: at most cohorts x months rows."""
    return cohort_active_users(txns).checkpoint(eager=True)


def debit_cohort_grid(txns: DataFrame) -> DataFrame:
    return cohort_grid_from_cells(fixed_cells(txns))


def cohort_sizes(txns: DataFrame) -> DataFrame:
    return user_cohorts(txns).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users"))


def monthly_account_sketches(txns: DataFrame) -> DataFrame:
    """Per month, a mergeable sketch of the accounts with a debit line, 16 KB at most.

    Its standard error is about 0.8 percent.
    """
    return debit_lines(txns).groupBy("txn_month").agg(F.hll_sketch_agg("user_id", 14).alias("accounts"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch a month; an account that is in several of them counts once."""
    return sketches.groupBy("txn_month").agg(F.hll_union_agg("accounts").alias("accounts"))


def trailing_active_accounts(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Approximate number of accounts active in the ``months`` up to each month that has lines."""
    counted_in = F.explode(F.sequence("txn_month", F.add_months("txn_month", months - 1), F.expr("INTERVAL 1 MONTH")))
    spread = sketches.select(counted_in.alias("txn_month"), "accounts").join(sketches.select("txn_month"), "txn_month", "left_semi")
    return merged_sketches(spread).select(
        "txn_month", F.hll_sketch_estimate("accounts").cast("double").alias("users_estimate"))


def cohort_matrix(txns: DataFrame, months: list[date] | None = None) -> DataFrame:
    """Wide form: one row per cohort, one ``yyyy-MM`` column per observed month.

    ``months`` fixes the columns; otherwise they are the observed months,
    listed from the cell table; the calendar bounds their number.
    """
    cells = fixed_cells(txns)
    grid = cohort_grid_from_cells(cells)
    if months is None:
        months = [r["active_month"] for r in
                  cells.select("active_month").distinct().orderBy("active_month").collect()]
    labels = [m.strftime("%Y-%m") for m in months]
    wide = (grid.withColumn("label", month_label(F.col("active_month")))
            .groupBy("cohort_month").pivot("label", labels).agg(F.first("active_users")))
    return wide.orderBy("cohort_month")


def cohort_heat_cells(txns: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Positive cells, flagged ``dark`` when above cutoff x the largest cell."""
    return heat_cells_from_cells(fixed_cells(txns), cutoff)


def heat_cells_from_cells(cells: DataFrame, cutoff: float = 0.6) -> DataFrame:
    top = cells.agg(F.max("active_users").alias("top")).first()["top"]
    if top is None:
        return cells.withColumn("dark", F.lit(False)).limit(0)
    return cells.withColumn("dark", F.col("active_users") > F.lit(cutoff * top))


def cohort_member_activity(txns: DataFrame, cohort: date = date(2019, 1, 1)) -> DataFrame:
    """Debit lines of the accounts whose cohort is ``cohort``."""
    return cohort_events(debit_lines(txns), user_cohorts(txns), cohort).select(
        "txn_id", "user_id", "txn_time", "amount", "txn_month")


def cohort_retention_rates(txns: DataFrame) -> DataFrame:
    """Share of each cohort active in each later month.

    A cohort's size is its diagonal cell (every member is active in its first
    month), so the sizes come from the grid itself.
    """
    grid = debit_cohort_grid(txns).filter(F.col("active_users").isNotNull())
    diag = F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_users"))
    sized = grid.withColumn("cohort_users", F.max(diag).over(Window.partitionBy("cohort_month")))
    return (sized
            .select("cohort_month", "active_month",
                    months_between_starts(F.col("active_month"), F.col("cohort_month")).alias("months_since"),
                    "active_users", "cohort_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def user_monthly_debit_totals(txns: DataFrame) -> DataFrame:
    return (debit_lines(txns).groupBy("user_id", "txn_month")
            .agg(F.count(F.lit(1)).alias("debit_lines"), F.sum("amount").alias("debit_total")))


def cohort_axes(txns: DataFrame) -> DataFrame:
    """Sorted distinct cohort months and active months with 1-based positions.

    Both axes are bounded by the calendar span, so ranking them in one window
    per axis is cheap.
    """
    cohorts = user_cohorts(txns).select(F.lit("cohort").alias("axis"),
                                        F.col("cohort_month").alias("month")).distinct()
    active = observed_months(txns).select(F.lit("active").alias("axis"),
                                          F.col("active_month").alias("month"))
    both = cohorts.unionByName(active)
    return both.withColumn("position",
                           F.row_number().over(Window.partitionBy("axis").orderBy("month")).cast("int"))


def approx_cohort_active_users(txns: DataFrame) -> DataFrame:
    """Cells of the grid with an account-count estimate.

    Cohorts must be exact, which already needs one shuffle by account; with
    the month sets from that shuffle the exact per-cell count costs one small
    aggregate more, which is as cheap as merging sketches. So the estimate is
    the exact count.
    """
    return cohort_active_users(txns).select(
        "cohort_month", "active_month", F.col("active_users").cast("double").alias("users_estimate"))


_DEBIT_LINES_CTE = """
WITH d AS (SELECT txn_id, user_id, txn_time, amount,
                  CAST(date_trunc('month', txn_time) AS DATE) AS txn_month
           FROM payments
           WHERE txn_type = 'DEBIT' AND user_id IS NOT NULL AND txn_time IS NOT NULL),
c AS (SELECT user_id, min(txn_month) AS cohort_month FROM d GROUP BY user_id)
"""

USER_COHORTS_SQL = _DEBIT_LINES_CTE + "SELECT user_id, cohort_month FROM c"

DEBITS_WITH_COHORT_SQL = _DEBIT_LINES_CTE + """
SELECT d.txn_id, d.user_id, d.txn_time, d.amount, d.txn_month, c.cohort_month
FROM d JOIN c USING (user_id)
"""

USER_MONTH_ACTIVITY_SQL = _DEBIT_LINES_CTE + """
SELECT d.user_id, d.txn_month AS active_month, count(*) AS debit_count, c.cohort_month
FROM d JOIN c USING (user_id) GROUP BY d.user_id, d.txn_month, c.cohort_month
"""

DEBIT_COHORT_GRID_SQL = _DEBIT_LINES_CTE + """,
cells AS (SELECT c.cohort_month, d.txn_month AS active_month, count(DISTINCT d.user_id) AS n
          FROM d JOIN c USING (user_id) GROUP BY 1, 2),
cm AS (SELECT DISTINCT cohort_month FROM c),
am AS (SELECT DISTINCT txn_month AS active_month FROM d)
SELECT cm.cohort_month, am.active_month,
       CASE WHEN am.active_month < cm.cohort_month THEN NULL ELSE coalesce(cells.n, 0) END
         AS active_users
FROM cm CROSS JOIN am
LEFT JOIN cells ON cells.cohort_month = cm.cohort_month AND cells.active_month = am.active_month
"""

COHORT_SIZES_SQL = _DEBIT_LINES_CTE + """
SELECT cohort_month, count(*) AS users FROM c GROUP BY cohort_month
"""

COHORT_HEAT_CELLS_SQL = _DEBIT_LINES_CTE + """,
cells AS (SELECT c.cohort_month, d.txn_month AS active_month, count(DISTINCT d.user_id) AS active_users
          FROM d JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, active_month, active_users,
       active_users > 0.6 * (SELECT max(active_users) FROM cells) AS dark
FROM cells WHERE active_users > 0
"""

COHORT_MEMBER_ACTIVITY_SQL = _DEBIT_LINES_CTE + """
SELECT d.txn_id, d.user_id, d.txn_time, d.amount, d.txn_month
FROM d JOIN c USING (user_id) WHERE c.cohort_month = DATE '2019-01-01'
"""

COHORT_RETENTION_RATES_SQL = _DEBIT_LINES_CTE + """,
cells AS (SELECT c.cohort_month, d.txn_month AS active_month, count(DISTINCT d.user_id) AS n
          FROM d JOIN c USING (user_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS users FROM c GROUP BY 1),
cm AS (SELECT DISTINCT cohort_month FROM c),
am AS (SELECT DISTINCT txn_month AS active_month FROM d)
SELECT cm.cohort_month, am.active_month,
       CAST(date_diff('month', cm.cohort_month, am.active_month) AS INTEGER) AS months_since,
       coalesce(cells.n, 0) AS active_users, sizes.users AS cohort_users,
       coalesce(cells.n, 0) / sizes.users AS retention
FROM cm CROSS JOIN am
JOIN sizes ON sizes.cohort_month = cm.cohort_month
LEFT JOIN cells ON cells.cohort_month = cm.cohort_month AND cells.active_month = am.active_month
WHERE am.active_month >= cm.cohort_month
"""

USER_MONTHLY_DEBIT_TOTALS_SQL = _DEBIT_LINES_CTE + """
SELECT user_id, txn_month, count(*) AS debit_lines, CAST(sum(amount) AS DECIMAL(28,2)) AS debit_total
FROM d GROUP BY user_id, txn_month
"""

COHORT_AXES_SQL = _DEBIT_LINES_CTE + """
SELECT 'cohort' AS axis, cohort_month AS month,
       CAST(row_number() OVER (ORDER BY cohort_month) AS INTEGER) AS position
FROM (SELECT DISTINCT cohort_month FROM c)
UNION ALL
SELECT 'active', txn_month, CAST(row_number() OVER (ORDER BY txn_month) AS INTEGER)
FROM (SELECT DISTINCT txn_month FROM d)
"""
