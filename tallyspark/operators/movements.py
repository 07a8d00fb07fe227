"""Accounts that enter or leave the top share by net amount, month by month.

An account's net amount changes only in months in which it has lines, so the work follows
these changes, not accounts times months. Values are dealt into ranges; counts per range and
month tell in which range each month's border lies, and only that range is split further.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.functions.dates import month_start
from tallyspark.operators.payments import CREDIT, DEBIT, signed_part

#: A range of values with at most this many changes is looked at value by value.
CLOSE_LOOK = 20_000
_LEAST = Decimal("-999999999999999999999999999.99")


def monthly_standings(txns: DataFrame) -> DataFrame:
    """Net amount of each account as of each month in which it has lines.

    ``until`` is the next such month, ``before`` the net amount before this one, and ``first``
    marks an account's first month. An account has at most one row a month here, whatever the
    number of its lines.
    """
    months = (txns.where("txn_time IS NOT NULL").groupBy("user_id", month_start(F.col("txn_time")).alias("txn_month"))
              .agg(F.sum(signed_part(DEBIT)).alias("_debit"), F.sum(signed_part(CREDIT)).alias("_credit")))
    in_order = Window.partitionBy("user_id").orderBy("txn_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    debit, credit = (F.sum(c).over(so_far).cast("decimal(28,2)") for c in ("_debit", "_credit"))
    return (months.withColumn("net_amount", debit - credit)
            .select("user_id", "txn_month", "net_amount", F.lead("txn_month").over(in_order).alias("until"),
                    F.lag("net_amount").over(in_order).alias("before"),
                    F.lag("txn_month").over(in_order).isNull().alias("first")))


def least_place(accounts: int, threshold: float) -> int:
    """The fewest accounts that must be smaller for a percent rank of ``threshold``."""
    others = max(accounts - 1, 1)
    place = math.ceil(threshold * others)  # the product may be rounded, so its neighbours are tried too
    return next(k for k in (place - 1, place, place + 1) if k / others >= threshold)


def monthly_borders(standings: DataFrame, threshold: float) -> list[tuple]:
    """``(month, value, inclusive)`` for each month: the top share lies above ``value``, or at it.

    An account belongs to the top share if its percent rank, (smaller values) / (accounts - 1),
    is at least ``threshold``; NULL is the smallest value. ``value`` is None if nobody does.
    One row per month reaches the driver in each step.
    """
    spark = standings.sparkSession
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    entry = F.struct(F.col("txn_month").alias("month"), F.lit(1).alias("n"))
    leaving = F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"))
    changes = (standings.select("net_amount", F.explode(F.array(entry, leaving)).alias("_c")).where("_c.month IS NOT NULL")
               .groupBy("net_amount", F.col("_c.month").alias("txn_month")).agg(F.sum("_c.n").alias("n"))
               .withColumn("_range", F.lit(0)))
    accounts, targets, months = 0, [], []
    # Accounts join once and never leave as a whole.
    for month, joined in standings.groupBy("txn_month").agg(F.count_if(F.col("first"))).orderBy("txn_month").collect():
        accounts += joined
        months.append(month)
        place = least_place(accounts, threshold)
        if place < accounts:
            targets.append((month, 0, place, 0))
    if not targets:
        return [(m, None, False) for m in months]
    schema, rows = "month date, _range int, _place bigint, _below bigint", None
    by_range = Window.partitionBy("_range").orderBy("txn_month").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("_here").over(Window.partitionBy("txn_month").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    while rows is None or CLOSE_LOOK < rows < before:
        # Split the ranges that hold a border, and find the part that holds it now.
        before, ranges = rows or math.inf, sorted({r for _, r, _, _ in targets})
        number = F.array_position(F.array(*map(F.lit, ranges)), F.col("_old")).cast("int") - 1
        changes = (changes.where(F.col("_range").isin(ranges)).withColumnRenamed("_range", "_old")
                   .repartitionByRange(parts, "_old", "net_amount")
                   .withColumn("_range", F.spark_partition_id() * len(ranges) + number).checkpoint())
        counts = changes.groupBy("_old", "_range", "txn_month").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("_rows"))
        every = counts.groupBy("_old", "_range").agg(F.sum("_rows").alias("_size")).withColumn(
            "txn_month", F.explode(F.array(*map(F.lit, months))))
        standing = every.join(counts.select("_range", "txn_month", "n"), ["_range", "txn_month"], "left").withColumn(
            "_here", F.coalesce(F.sum("n").over(by_range), F.lit(0)))
        wanted = F.broadcast(spark.createDataFrame(targets, schema).withColumnsRenamed({"month": "txn_month", "_range": "_old"}))
        found = (standing.join(wanted, ["_old", "txn_month"]).withColumn("_below", F.col("_below") + upto - F.col("_here"))
                 .where("_below <= _place AND _place < _below + _here")
                 .select("txn_month", "_range", "_place", "_below", "_size").collect())
        targets, rows = [tuple(r)[:4] for r in found], max(r["_size"] for r in found)
        changes = changes.drop("_old")
    # The values of one small range a month, as they stood then, in order.
    values = (changes.join(F.broadcast(spark.createDataFrame(targets, schema)), "_range").where("txn_month <= month")
              .groupBy("month", "_place", "_below", "net_amount").agg(F.sum("n").alias("n")).where("n > 0"))
    smaller = F.col("_below") + F.sum("n").over(
        Window.partitionBy("month").orderBy("net_amount").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    found = (values.withColumn("_smaller", smaller).where("_smaller <= _place AND _place < _smaller + n")
             .select("month", "net_amount", (F.col("_smaller") == F.col("_place")).alias("inclusive")).collect())
    borders = {r["month"]: (_LEAST if r["net_amount"] is None else r["net_amount"], r["inclusive"]) for r in found}
    return [(m, *borders.get(m, (None, False))) for m in months]


def top_share_movements(txns: DataFrame, threshold: float = 0.90) -> DataFrame:
    """One row per month and account that entered or left the accounts at or above ``threshold``.

    Each month is compared with the last one that has lines. ``net_amount`` covers all lines
    up to the month. Lines without a time are left out; the NULL account counts as one.
    ``threshold`` is above 0 and at most 1.
    """
    standings = monthly_standings(txns).checkpoint()
    borders = monthly_borders(standings, threshold)
    moved = "txn_month date, user_id bigint, movement string, net_amount decimal(29,2)"
    if all(value is None for _, value, _ in borders):
        return txns.sparkSession.createDataFrame([], moved)
    months = F.array(*[F.lit(month) for month, _, _ in borders])

    def border(value, inclusive) -> list[Column]:
        return [F.lit(value).cast("decimal(29,2)"), F.lit(inclusive)]

    steps = []
    for (_, *earlier), (month, *now) in zip([(None, None, False), *borders], borders, strict=False):
        (v0, i0), (v1, i1) = border(*earlier), border(*now)
        steps.append(F.struct(F.lit(month).alias("month"), v0.alias("v0"), i0.alias("i0"), v1.alias("v1"), i1.alias("i1")))

    def above(net: Column, value: Column, inclusive: Column) -> Column:
        return F.coalesce((net > value) | (inclusive & (net == value)), F.lit(False))

    net = F.col("net_amount")

    def moves(step: Column) -> Column:
        earlier = F.when(step["month"] == F.col("txn_month"), F.col("before")).otherwise(net)
        return above(net, step["v1"], step["i1"]) != above(earlier, step["v0"], step["i0"])

    # The months in which this net amount stood, of which only those with a movement go on.
    first = F.array_position(months, F.col("txn_month")).cast("int")
    end = F.coalesce(F.array_position(months, F.col("until")).cast("int"), F.lit(len(borders) + 1))
    lowest = min(value for _, value, _ in borders if value is not None)
    near = standings.where(F.greatest("net_amount", "before") >= F.lit(lowest).cast("decimal(29,2)"))
    return near.select("user_id", "net_amount", F.explode(F.filter(F.slice(F.array(*steps), first, end - first), moves)).alias("_s")).select(
        F.col("_s.month").alias("txn_month"), "user_id",
        F.when(above(net, F.col("_s.v1"), F.col("_s.i1")), "entered").otherwise("left").alias("movement"), "net_amount")


TOP_TENTH_MOVEMENTS_SQL = """
WITH p AS (SELECT *, CAST(date_trunc('month', txn_time) AS DATE) AS line_month FROM payments WHERE txn_time IS NOT NULL),
m AS (SELECT DISTINCT line_month AS txn_month FROM p),
n AS (SELECT m.txn_month, user_id,
             sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END)
             - sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS net_amount
      FROM m JOIN p ON line_month <= m.txn_month GROUP BY m.txn_month, user_id),
r AS (SELECT *, percent_rank() OVER (PARTITION BY txn_month ORDER BY net_amount ASC NULLS FIRST) >= 0.90 AS top FROM n),
s AS (SELECT *, coalesce(lag(top) OVER (PARTITION BY user_id ORDER BY txn_month), FALSE) AS was FROM r)
SELECT txn_month, user_id, CASE WHEN top THEN 'entered' ELSE 'left' END AS movement,
       CAST(net_amount AS DECIMAL(29,2)) AS net_amount
FROM s WHERE top <> was
"""
