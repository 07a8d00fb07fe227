"""Ranking over a whole table without funnelling rows into one task.

Top-k answers (nth highest, nth by position, top rows) use Spark's bounded
``TakeOrderedAndProject``: each task keeps k rows and only those reach the
final merge. Ranks that every row needs (percent rank, decile) come from
``global_positions``: a range-partitioned sort whose per-partition counts are
prefix-summed into offsets, so the work is spread over all partitions and a
hot value is split across partitions by the tie-break columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.session import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def nth_highest(df: DataFrame, col: str = "amount", n: int = 7) -> DataFrame:
    """Every row whose ``col`` is the nth-highest distinct value, with ``rnk`` = n.

    The n largest distinct values are found with a partial-aggregated distinct
    and a bounded top-n, then broadcast (one row) back to the rows. Fewer than
    n distinct values give no rows. Ranks ignore every other column.
    """
    top = (df.select(col).filter(F.col(col).isNotNull()).distinct()
           .orderBy(F.col(col).desc()).limit(n))
    nth = (top.withColumn("rnk", F.row_number().over(Window.orderBy(F.col(col).desc())))
           .filter(F.col("rnk") == n))
    return df.join(F.broadcast(nth), col, "inner")


def nth_by_position(df: DataFrame, col: str = "amount", n: int = 7,
                    tie_break: str = "txn_id") -> DataFrame:
    """The one row at 1-based position n by ``col`` descending (NULLs last)."""
    return (df.orderBy(F.col(col).desc_nulls_last(), F.col(tie_break).asc_nulls_first())
            .offset(n - 1).limit(1))


def top_ranked(df: DataFrame, col: str = "amount", k: int = 10,
               tie_break: str = "txn_id") -> DataFrame:
    """The first k rows by ``col`` descending, each with the dense rank of its value.

    Every value above a kept row's value belongs to a kept row, so ranking the
    k kept rows gives their dense rank among all rows.
    """
    head = df.orderBy(F.col(col).desc_nulls_last(), F.col(tie_break).asc_nulls_first()).limit(k)
    return head.withColumn("rnk", F.dense_rank().over(Window.orderBy(F.col(col).desc_nulls_last())))


def nth_highest_per_group(df: DataFrame, group: str, col: str = "amount", n: int = 7) -> DataFrame:
    """Per group, the rows at the nth-highest distinct value of ``col``.

    Distinct (group, value) pairs are ranked with a group-limited window, which
    Spark trims to n values per group before the shuffle, so a hot group sends
    at most n rows per task.
    """
    values = df.select(group, col).filter(F.col(col).isNotNull()).distinct()
    ranked = values.withColumn(
        "rnk", F.dense_rank().over(Window.partitionBy(group).orderBy(F.col(col).desc())))
    nth = ranked.filter(F.col("rnk") == n)
    return df.join(nth, [group, col], "inner")


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total ``order``.

    ``order`` must be total (end with a unique tie-break) for positions to be
    deterministic. The rows are range-partitioned on the order, sorted within
    partitions and checkpointed into the shared folder, which fixes partition
    contents; per-partition counts (one row per partition) are prefix-summed
    and broadcast as offsets.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    fixed = ordered.checkpoint(eager=True)
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _INDEX_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_part", "_off")), "_part")
            .withColumn(pos_col, F.col("_off") + F.col("_idx") + 1)
            .drop("_mid", "_part", "_idx", "_off"))


def tie_ranks(positioned: DataFrame, keys: Sequence[str], pos_col: str = "pos",
              rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """rank = least position among rows equal on ``keys`` (NULLs equal).

    The least position per key is a partial aggregate; joining it back is a
    join against one row per key, which AQE splits when a key is hot. With
    ``size_col`` the size of each tie group is added too.
    """
    aggs = [F.min(pos_col).alias(rank_col)]
    if size_col:
        aggs.append(F.count(F.lit(1)).alias(size_col))
    firsts = positioned.groupBy(*keys).agg(*aggs)
    firsts = firsts.select(*[F.col(k).alias(f"_tk{i}") for i, k in enumerate(keys)], rank_col,
                           *([size_col] if size_col else []))
    cond = [F.col(k).eqNullSafe(F.col(f"_tk{i}")) for i, k in enumerate(keys)]
    joined = positioned.join(firsts, cond, "inner")
    return joined.drop(*[f"_tk{i}" for i in range(len(keys))])


def ntile_of(position: Column, n: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position, earlier buckets one larger."""
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((position - big - 1) / q) + 1).cast("int")


def _count(df: DataFrame) -> int:
    return df.count()


def percent_ranks(totals: DataFrame, value: str = "net_amount", key: str = "user_id",
                  percent: str | None = None) -> DataFrame:
    """``pct_rank`` = (rank - 1) / (n - 1) ascending with NULL first; 0 when n = 1."""
    n = _count(totals)
    positioned = global_positions(
        totals, [F.col(value).asc_nulls_first(), F.col(key).asc_nulls_first()], "_apos")
    ranked = tie_ranks(positioned, [value], "_apos", "_arank")
    denom = max(n - 1, 1)
    pct = F.when(F.lit(n) == 1, F.lit(0.0)).otherwise((F.col("_arank") - 1) / F.lit(float(denom)))
    ranked = ranked.withColumn("pct_rank", pct.cast("double"))
    if percent:
        # From whole numbers, halves up: a double may lie just below the half.
        hundredths = F.expr(f"(20000 * (_arank - 1) + {denom}) div {2 * denom}")
        ranked = ranked.withColumn(percent, (hundredths / 100).cast("double"))
    return ranked.drop("_apos", "_arank")


def percent_ranks_and_deciles(totals: DataFrame, value: str = "net_amount", key: str = "user_id",
                              buckets: int = 10) -> DataFrame:
    """``pct_rank`` and ``decile`` from a single distributed sort.

    The ascending sort (value NULL first, key ascending) gives each row its
    position p, its tie group's rank r and size s. The position in the
    descending order (value NULL last, key ascending) is then
    (n - r + 1 - s) + (p - r) + 1: the rows of larger values come first, and
    within a tie group the keys keep their ascending order. This also holds
    for the NULL group, which is first ascending and last descending.
    """
    n = _count(totals)
    positioned = global_positions(
        totals, [F.col(value).asc_nulls_first(), F.col(key).asc_nulls_first()], "_apos")
    ranked = tie_ranks(positioned, [value], "_apos", "_arank", "_asize")
    denom = max(n - 1, 1)
    pct = F.when(F.lit(n) == 1, F.lit(0.0)).otherwise((F.col("_arank") - 1) / F.lit(float(denom)))
    desc_pos = (F.lit(n) - F.col("_arank") + 1 - F.col("_asize")) + (F.col("_apos") - F.col("_arank")) + 1
    return (ranked.withColumn("pct_rank", pct.cast("double"))
            .withColumn("decile", ntile_of(desc_pos, F.lit(n), buckets))
            .drop("_apos", "_arank", "_asize"))


def deciles(totals: DataFrame, value: str = "net_amount", key: str = "user_id",
            buckets: int = 10) -> DataFrame:
    """``decile`` = ntile(buckets) by value descending (NULL last), key ascending."""
    n = _count(totals)
    positioned = global_positions(
        totals, [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()], "_dpos")
    return positioned.withColumn("decile", ntile_of(F.col("_dpos"), F.lit(n), buckets)) \
        .drop("_dpos")


def top_ntile(totals: DataFrame, value: str = "net_amount", key: str = "user_id",
              buckets: int = 10) -> DataFrame:
    """Rows of the first of ``buckets`` buckets: ceil(n / buckets) rows, ties split by key."""
    n = _count(totals)
    keep = -(-n // buckets)
    positioned = global_positions(
        totals, [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()], "_dpos")
    return (positioned.filter(F.col("_dpos") <= keep)
            .withColumn("decile", F.lit(1).cast("int")).drop("_dpos"))


def top_percentile(totals: DataFrame, threshold: float = 0.90, value: str = "net_amount",
                   key: str = "user_id") -> DataFrame:
    """Rows whose percent rank is at least ``threshold``, tied groups whole."""
    ranked = percent_ranks(totals, value, key, percent="percentile_rank")
    return ranked.filter(F.col("pct_rank") >= F.lit(threshold)).drop("pct_rank")


SEVENTH_HIGHEST_IMPS_DEBIT_SQL = """
WITH d AS (SELECT amount, user_id, txn_time, txn_id,
                  dense_rank() OVER (ORDER BY amount DESC) AS rnk
           FROM payments
           WHERE narration = 'IMPS' AND txn_type = 'DEBIT' AND amount IS NOT NULL)
SELECT amount, user_id, txn_time, txn_id, CAST(rnk AS INTEGER) AS rnk FROM d WHERE rnk = 7
"""

IMPS_DEBIT_AT_POSITION_SQL = """
SELECT amount, user_id, txn_time, txn_id FROM payments
WHERE narration = 'IMPS' AND txn_type = 'DEBIT'
ORDER BY amount DESC NULLS LAST, txn_id ASC LIMIT 1 OFFSET 6
"""

TOP_IMPS_DEBITS_SQL = """
WITH d AS (SELECT amount, user_id, txn_time, txn_id,
                  dense_rank() OVER (ORDER BY amount DESC NULLS LAST) AS rnk
           FROM payments WHERE narration = 'IMPS' AND txn_type = 'DEBIT')
SELECT CAST(rnk AS INTEGER) AS rnk, amount, user_id, txn_time, txn_id FROM d
ORDER BY amount DESC NULLS LAST, txn_id ASC LIMIT 10
"""

NTH_HIGHEST_DEBIT_PER_CATEGORY_SQL = """
WITH d AS (SELECT narration, amount, user_id, txn_time, txn_id,
                  dense_rank() OVER (PARTITION BY narration ORDER BY amount DESC) AS rnk
           FROM payments
           WHERE txn_type = 'DEBIT' AND narration IS NOT NULL AND amount IS NOT NULL)
SELECT narration, amount, user_id, txn_time, txn_id, CAST(rnk AS INTEGER) AS rnk FROM d WHERE rnk = 7
"""

_NET_CTE = """
WITH t AS (
  SELECT user_id,
         CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_debit,
         CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_credit
  FROM payments GROUP BY user_id),
n AS (SELECT user_id, total_debit, total_credit,
             CAST(total_debit - total_credit AS DECIMAL(29,2)) AS net_amount FROM t)
"""

TOP_DECILE_USERS_SQL = _NET_CTE + """,
b AS (SELECT *, ntile(10) OVER (ORDER BY net_amount DESC NULLS LAST, user_id ASC NULLS FIRST) AS decile
      FROM n)
SELECT user_id, net_amount, total_debit, total_credit, CAST(decile AS INTEGER) AS decile
FROM b WHERE decile = 1
"""

TOP_PERCENTILE_USERS_SQL = _NET_CTE + """,
r AS (SELECT *, CASE WHEN count(*) OVER () = 1 THEN 0.0
                     ELSE percent_rank() OVER (ORDER BY net_amount ASC NULLS FIRST) END AS pct
      FROM n)
SELECT user_id, net_amount, total_debit, total_credit,
       CAST(round(CAST(pct * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS percentile_rank
FROM r WHERE pct >= 0.90
"""

USER_PERCENT_RANKS_SQL = _NET_CTE + """
SELECT user_id, net_amount,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE percent_rank() OVER (ORDER BY net_amount ASC NULLS FIRST) END AS pct_rank,
       CAST(ntile(10) OVER (ORDER BY net_amount DESC NULLS LAST, user_id ASC NULLS FIRST) AS INTEGER)
         AS decile
FROM n
"""
