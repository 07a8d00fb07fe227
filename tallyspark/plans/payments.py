"""Payment analysis jobs over ``<tables_dir>/payments.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark import schemas
from tallyspark.operators import bookings, cohorts, distribution, movements, payments as pay, ranking
from tallyspark.session import fresh_dir
from tallyspark.sources.sinks import write_results, write_table
from tallyspark.sources.tables import check_every_file, read_payment_exports, read_payments, table_path


def _imps_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_payments(spark, tables_dir)
    return pay.filter_transactions(txns, txn_type=pay.DEBIT, narration="IMPS") \
        .select("amount", "user_id", "txn_time", "txn_id")


def seventh_highest_imps_debit(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return _nth_highest_debit(_imps_debits(spark, tables_dir), n)


def _nth_highest_debit(debits: DataFrame, n: int = 7) -> DataFrame:
    rows = ranking.nth_highest(debits, "amount", n)
    return rows.select("amount", "user_id", "txn_time", "txn_id", F.col("rnk").cast("int"))


def imps_debit_at_position(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return ranking.nth_by_position(_imps_debits(spark, tables_dir), "amount", n)


def top_imps_debits(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return _top_debits(_imps_debits(spark, tables_dir), k)


def _top_debits(debits: DataFrame, k: int = 10) -> DataFrame:
    rows = ranking.top_ranked(debits, "amount", k)
    return rows.select(F.col("rnk").cast("int"), "amount", "user_id", "txn_time", "txn_id")


def nth_highest_debit_per_category(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    txns = read_payments(spark, tables_dir)
    debits = pay.filter_transactions(txns, txn_type=pay.DEBIT).filter(
        F.col("narration").isNotNull()).select("narration", "amount", "user_id", "txn_time", "txn_id")
    rows = ranking.nth_highest_per_group(debits, "narration", "amount", n)
    return rows.select("narration", "amount", "user_id", "txn_time", "txn_id", F.col("rnk").cast("int"))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.category_counts(read_payments(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.category_summary(read_payments(spark, tables_dir))


def user_net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.user_net_amounts(read_payments(spark, tables_dir))


def user_category_net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.user_category_net_amounts(read_payments(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.dataset_profile(read_payments(spark, tables_dir))


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.distinct_users(read_payments(spark, tables_dir)).orderBy(F.col("user_id").asc_nulls_first())


def repeated_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.repeated_payment_lines(read_payments(spark, tables_dir))


def off_vocabulary_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.off_vocabulary_values(read_payments(spark, tables_dir))


def monthly_category_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.monthly_category_volume(read_payments(spark, tables_dir))


def monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.monthly_net_flow(read_payments(spark, tables_dir))


def _user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account totals, checkpointed: the ranking jobs read them several times."""
    totals = pay.user_net_amounts(read_payments(spark, tables_dir))
    return totals.checkpoint(eager=True)


def top_decile_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = ranking.top_ntile(_user_totals(spark, tables_dir))
    return top.select("user_id", "net_amount", "total_debit", "total_credit", "decile")


def top_percentile_users(spark: SparkSession, tables_dir: str, threshold: float = 0.90) -> DataFrame:
    top = ranking.top_percentile(_user_totals(spark, tables_dir), threshold)
    return top.select("user_id", "net_amount", "total_debit", "total_credit", "percentile_rank")


def user_percent_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = _user_totals(spark, tables_dir).select("user_id", "net_amount")
    both = ranking.percent_ranks_and_deciles(totals)
    return both.select("user_id", "net_amount", "pct_rank", "decile")


def top_tenth_movements(spark: SparkSession, tables_dir: str, threshold: float = 0.90) -> DataFrame:
    return movements.top_share_movements(read_payments(spark, tables_dir), threshold)


def backdated_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings.backdated_payment_lines(read_payments(spark, tables_dir), read_payment_exports(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings.restated_months(read_payments(spark, tables_dir), read_payment_exports(spark, tables_dir))


def approx_top_percentile_threshold(spark: SparkSession, tables_dir: str, p: float = 0.9,
                                    eps: float = 0.001) -> DataFrame:
    """Approximate p-quantile of account nets and the exact count reaching it."""
    nets = _user_totals(spark, tables_dir).filter(F.col("net_amount").isNotNull())
    accuracy = int(10 / eps)
    thr = nets.agg(F.percentile_approx("net_amount", p, accuracy).alias("t")).first()["t"]
    if thr is None:
        return nets.select(F.col("net_amount").alias("threshold"),
                           F.lit(0).cast("bigint").alias("users_at_or_above")).limit(0)
    return (nets.filter(F.col("net_amount") >= F.lit(thr))
            .agg(F.lit(thr).cast("decimal(29,2)").alias("threshold"),
                 F.count(F.lit(1)).alias("users_at_or_above")))


def _loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.load_amounts(read_payments(spark, tables_dir))


def load_amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    credits = pay.filter_transactions(read_payments(spark, tables_dir), txn_type=pay.CREDIT)
    return distribution.amount_summary(credits.select("amount"))


def load_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.quantile_table(_loads(spark, tables_dir).select("amount"))


def load_amount_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.amount_shape(_loads(spark, tables_dir).select("amount"))


def load_amount_histogram(spark: SparkSession, tables_dir: str, bins: int = 25) -> DataFrame:
    return distribution.histogram(_loads(spark, tables_dir).select("amount"), bins=bins)


def load_amount_normal_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.normal_fit(_loads(spark, tables_dir).select("amount"))


def load_amount_box_plot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.box_plot_stats(_loads(spark, tables_dir).select("amount"))


def load_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    loads = _loads(spark, tables_dir).select("txn_id", "user_id", "txn_time", "amount")
    return distribution.box_plot_outliers(loads)


def category_amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_payments(spark, tables_dir)
    lines = txns.filter(F.col("txn_type").isin(pay.DEBIT, pay.CREDIT)) \
        .select("narration", "txn_type", "amount")
    return distribution.grouped_summary(lines, ["narration", "txn_type"])


def approx_load_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.approx_quantiles(_loads(spark, tables_dir).select("amount"))


def approx_distinct_users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = read_payments(spark, tables_dir)
    return txns.groupBy("narration").agg(
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("users_estimate"))


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.user_cohorts(read_payments(spark, tables_dir))


def debits_with_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.debits_with_cohort(read_payments(spark, tables_dir))


def user_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.user_month_activity(read_payments(spark, tables_dir))


def debit_cohort_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.debit_cohort_grid(read_payments(spark, tables_dir))


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(read_payments(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(read_payments(spark, tables_dir))


def cohort_heat_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_heat_cells(read_payments(spark, tables_dir))


def cohort_member_activity(spark: SparkSession, tables_dir: str,
                           cohort: date = date(2019, 1, 1)) -> DataFrame:
    return cohorts.cohort_member_activity(read_payments(spark, tables_dir), cohort)


def cohort_retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention_rates(read_payments(spark, tables_dir))


def user_monthly_debit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.user_monthly_debit_totals(read_payments(spark, tables_dir))


def cohort_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_axes(read_payments(spark, tables_dir))


def approx_cohort_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.approx_cohort_active_users(read_payments(spark, tables_dir))


def ingest_payments(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the export as the typed table ``<target>/payments``, and ``<target>/report`` beside it.

    The report holds the row count and the first and last booking date. One file with other
    columns than the six fails the job before anything is written.
    """
    check_every_file(spark, table_path(tables_dir, "payments"), schemas.PAYMENTS)
    write_table(read_payments(spark, tables_dir), f"{target}/payments")
    written = spark.read.schema(schemas.PAYMENTS).parquet(f"{target}/payments")
    write_table(pay.dataset_profile(written).select("row_count", "first_date", "last_date"), f"{target}/report")
    return written


def payments_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_payments(spark, tables_dir, fresh_dir(spark, "payments"))


def analysis_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The result tables of the five payment analyses.

    The payments are read four times: for the totals of each account, for the cohort cells,
    for the figures of each rail, and for a table of the credits and IMPS debits, from which
    the ranking of debits and the distribution of credits are computed.
    """
    txns = read_payments(spark, tables_dir)
    totals = pay.user_net_amounts(txns).checkpoint(eager=True)
    cells = cohorts.cohort_active_users(txns).checkpoint(eager=True)
    rails = pay.category_summary(txns).checkpoint(eager=True)
    imps_debit = (F.col("txn_type") == pay.DEBIT) & (F.col("narration") == "IMPS")
    chosen = txns.where(imps_debit | (F.col("txn_type") == pay.CREDIT)).select("txn_type", "amount", "user_id", "txn_time", "txn_id")
    place = fresh_dir(spark, "report-lines")
    chosen.write.partitionBy("txn_type").parquet(place)
    chosen = spark.read.schema(chosen.schema).parquet(place)
    debits, credits = (chosen.where(F.col("txn_type") == kind).drop("txn_type") for kind in (pay.DEBIT, pay.CREDIT))
    loads = credits.where("amount IS NOT NULL")
    amounts = loads.select("amount")
    figures = distribution.box_plot_figures(amounts)
    return {
        "seventh_highest_imps_debit": _nth_highest_debit(debits),
        "imps_debit_at_position": ranking.nth_by_position(debits, "amount", 7),
        "top_imps_debits": _top_debits(debits),
        "category_counts": rails.where(F.col("transaction_category").isin(*pay.LISTED_CATEGORIES)).select(
            "transaction_category", "total_transactions", "debit_count", "credit_count"),
        "category_summary": rails,
        "load_amount_summary": distribution.amount_summary(credits.select("amount")),
        "load_amount_histogram": distribution.histogram(amounts),
        "load_amount_normal_fit": distribution.normal_fit(amounts),
        "load_amount_box_plot": distribution.box_plot_stats(amounts, figures=figures),
        "load_amount_outliers": distribution.box_plot_outliers(
            loads.select("txn_id", "user_id", "txn_time", "amount"), figures=figures),
        "debit_cohort_grid": cohorts.cohort_grid_from_cells(cells),
        "cohort_sizes": cells.where("cohort_month = active_month").select("cohort_month", F.col("active_users").alias("users")),
        "cohort_heat_cells": cohorts.heat_cells_from_cells(cells),
        "top_decile_users": ranking.top_ntile(totals).select(
            "user_id", "net_amount", "total_debit", "total_credit", "decile"),
        "top_percentile_users": ranking.top_percentile(totals).select(
            "user_id", "net_amount", "total_debit", "total_credit", "percentile_rank"),
    }


def run_payment_report(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Run all five analyses and save each result table below ``target``."""
    return write_results(analysis_tables(spark, tables_dir), target)


def payment_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_payment_report(spark, tables_dir, fresh_dir(spark, "report"))
