"""Payment aggregates kept current over a stream of payment lines.

Each job's totals are a streaming aggregation whose state is keyed and
partitioned like the batch aggregate; late or back-dated lines simply update
their key, because no watermark drops them. Tables with a row per account are
published as changed rows (``sources.keyed``), small ones whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark import schemas
from tallyspark.functions.dates import month_start
from tallyspark.operators import payments as pay
from tallyspark.operators.cohorts import (account_months, cohort_active_users, merged_sketches, monthly_account_sketches,
                                          trailing_active_accounts)
from tallyspark.session import fresh_dir
from tallyspark.sources.keyed import KeyedTable
from tallyspark.sources.sinks import latest_version, read_latest, write_snapshot
from tallyspark.sources.tables import table_path
from tallyspark.streaming.runner import read_stream, run_available


def _source(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "payments"), schemas.PAYMENTS, max_files)


def run_category_counts(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Per-rail counts; the result is tiny, so each batch publishes it whole."""
    counts = pay.category_counts(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out, batch_id + 1)

    run_available(counts, "complete", sink, checkpoint)


def _per_account(spark: SparkSession, root: str, aggregate) -> KeyedTable:
    """The published table of an aggregate by account."""
    return KeyedTable(spark, root, aggregate(spark.createDataFrame([], schemas.PAYMENTS)).schema, ["user_id"])


def run_user_net_amounts(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Per-account totals; each batch publishes the accounts it changed."""
    totals = _per_account(spark, f"{out}/totals", pay.user_net_amounts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals.publish(batch, batch_id + 1, max((v for v in totals.versions() if v <= batch_id), default=None))

    run_available(pay.user_net_amounts(lines), "update", sink, checkpoint)


def user_net_amounts_view(spark: SparkSession, out: str) -> DataFrame | None:
    totals = _per_account(spark, f"{out}/totals", pay.user_net_amounts)
    versions = totals.versions()
    return totals.read(versions[-1]) if versions else None


def run_monthly_net_flow(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Monthly flow from two stateful queries over the same lines.

    Debit and credit sums are a streaming aggregate by month (state: one row
    per month). Active accounts come from a streaming de-duplication of
    (month, account) pairs followed by a count per month: the state store
    looks each pair up, so a batch costs time in proportion to its own size,
    and a back-dated line simply lands in its own month. Both results are
    small and published whole; ``monthly_net_flow_view`` joins them.
    """
    timed = lines.filter(F.col("txn_time").isNotNull()) \
        .withColumn("txn_month", month_start(F.col("txn_time")))
    sums = timed.groupBy("txn_month").agg(
        F.sum(F.when(F.col("txn_type") == F.lit(pay.DEBIT), F.col("amount"))).alias("debit_total"),
        F.sum(F.when(F.col("txn_type") == F.lit(pay.CREDIT), F.col("amount"))).alias("credit_total"))
    actives = (timed.filter(F.col("user_id").isNotNull()).select("txn_month", "user_id")
               .dropDuplicates().groupBy("txn_month").agg(F.count(F.lit(1)).alias("active_users")))

    def publish(root):
        def sink(batch: DataFrame, batch_id: int) -> None:
            write_snapshot(batch, root, batch_id + 1)
        return sink

    run_available(sums, "complete", publish(f"{out}/_sums"), f"{checkpoint}/sums")
    run_available(actives, "complete", publish(f"{out}/_actives"), f"{checkpoint}/actives")


def monthly_net_flow_view(spark: SparkSession, out: str) -> DataFrame | None:
    """The published monthly flow: newest sums joined with newest active counts."""
    sums = read_latest(spark, f"{out}/_sums")
    if sums is None:
        return None
    actives = read_latest(spark, f"{out}/_actives")
    zero = F.lit(0).cast("decimal(28,2)")
    flow = sums.select("txn_month",
                       F.coalesce("debit_total", zero).cast("decimal(28,2)").alias("debit_total"),
                       F.coalesce("credit_total", zero).cast("decimal(28,2)").alias("credit_total"))
    if actives is not None:
        flow = flow.join(actives, "txn_month", "left")
    else:
        flow = flow.withColumn("active_users", F.lit(None).cast("bigint"))
    return flow.select("txn_month", "debit_total", "credit_total",
                       (F.col("debit_total") - F.col("credit_total")).alias("net"),
                       F.coalesce("active_users", F.lit(0).cast("bigint")).alias("active_users"))


def _cell_counts(accounts: DataFrame, sign: int) -> DataFrame:
    cells = accounts.select("cohort_month", F.explode("months").alias("active_month"))
    return cells.groupBy("cohort_month", "active_month").agg((sign * F.count(F.lit(1))).alias("active_users"))


def run_cohort_active_users(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Cohort cells from per-account state: first month and set of active months.

    The month set of an account holds at most one entry per calendar month. A batch takes
    the accounts it changed out of the cells they counted in before and adds them to those
    they count in now, so a back-dated debit moves its account to an earlier cohort.
    """
    accounts, cells_root = _per_account(spark, f"{out}/accounts", account_months), f"{out}/cells"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Cells are written last, so the accounts of their latest version belong to them.
        last = latest_version(spark, cells_root, before=batch_id + 1)
        accounts.publish(batch, batch_id + 1, last)
        cells = _cell_counts(batch, 1)
        if last is not None:
            cells = (cells.unionByName(_cell_counts(accounts.read_keys(last, batch), -1))
                     .unionByName(read_latest(spark, cells_root, before=batch_id + 1)))
        cells = cells.groupBy("cohort_month", "active_month").agg(F.sum("active_users").alias("active_users"))
        write_snapshot(cells.where("active_users > 0"), cells_root, batch_id + 1)

    run_available(account_months(lines), "update", sink, checkpoint)


def run_account_sketches(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """A sketch of the active accounts per month; each batch merges its own into those kept.

    Merging is idempotent, so repeated lines and replayed batches change nothing, and a
    back-dated line joins its own month without any earlier line being read again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        sketches = monthly_account_sketches(batch)
        kept = read_latest(spark, out, before=batch_id + 1)
        write_snapshot(sketches if kept is None else merged_sketches(sketches.unionByName(kept)), out, batch_id + 1)

    run_available(lines, "append", sink, checkpoint, cache=False)


def stream_job(spark: SparkSession, job, source: str, work: str, result: str = "",
               max_files: int | None = None) -> DataFrame | None:
    """Run (or resume) ``job`` over the payment files at ``source`` in ``work``.

    Returns the newest published result, or None before any batch.
    """
    out = f"{work}/out"
    lines = read_stream(spark, source, schemas.PAYMENTS, max_files)
    job(spark, lines, out, f"{work}/checkpoint")
    if result == "flow":
        return monthly_net_flow_view(spark, out)
    if result == "totals":
        return user_net_amounts_view(spark, out)
    return read_latest(spark, f"{out}/{result}" if result else out)


def _run(spark: SparkSession, tables_dir: str, kind: str, job, batch_op, result: str = "") -> DataFrame:
    found = stream_job(spark, job, table_path(tables_dir, "payments"), fresh_dir(spark, kind), result)
    if found is None:
        return batch_op(spark.createDataFrame([], schemas.PAYMENTS))
    return found


def streaming_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-category-counts", run_category_counts, pay.category_counts)


def streaming_user_net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-user-net", run_user_net_amounts, pay.user_net_amounts, "totals")


def streaming_monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-monthly-flow", run_monthly_net_flow, pay.monthly_net_flow,
                "flow")


def streaming_cohort_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "stream-cohorts", run_cohort_active_users, cohort_active_users, "cells")


def trailing_year_job(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Take in the payment files that are new at ``source``; active accounts of each trailing year."""
    sketches = stream_job(spark, run_account_sketches, source, work, max_files=max_files)
    if sketches is None:
        sketches = monthly_account_sketches(spark.createDataFrame([], schemas.PAYMENTS))
    return trailing_active_accounts(sketches)


def trailing_year_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_year_job(spark, table_path(tables_dir, "payments"), fresh_dir(spark, "trailing-year"))
