"""Merging a run's outcomes into the task table, and reports over a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.functions.text import blank_as_empty, strip_ws
from tallyspark.schemas import TASK_KEY, TYPED_TASKS
from tallyspark.operators.ranking import global_positions

#: Columns of a whole task sheet, results included.
SHEET_WIDTH = 16


def next_status(status, success, outcome_status):
    """'Done' on success, 'Needs Review' for a human-review outcome, else unchanged."""
    return (F.when(success, F.lit("Done"))
            .when(F.lower(outcome_status).contains("human review"), F.lit("Needs Review"))
            .otherwise(status))


def apply_results(typed: DataFrame, outcomes: DataFrame, run_ts: str) -> DataFrame:
    """Keyed update of the result columns and status; no row is added or removed.

    The key is (source_file, row_number). A result without an ID clears the old
    one; a result without a refund keeps the old refund.
    """
    res = outcomes.select(*TASK_KEY, F.lit(True).alias("_hit"), F.col("success").alias("_ok"),
                          F.col("return_id").alias("_rid"), F.col("return_status").alias("_rst"),
                          F.col("refund_amount").alias("_ramt"), F.col("log_message").alias("_log"))
    j = typed.join(res, TASK_KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = {
        "refund_id": F.when(hit, F.coalesce(F.col("_rid"), F.lit(""))).otherwise(F.col("refund_id")),
        "return_status": F.when(hit, F.col("_rst")).otherwise(F.col("return_status")),
        "refund_amount": F.when(hit, F.coalesce(F.col("_ramt"), F.col("refund_amount")))
        .otherwise(F.col("refund_amount")),
        "timestamp": F.when(hit, F.lit(run_ts)).otherwise(F.col("timestamp")),
        "log": F.when(hit, F.col("_log")).otherwise(F.col("log")),
        "status": F.when(hit, next_status(F.col("status"), F.col("_ok"), F.col("_rst")))
        .otherwise(F.col("status")),
    }
    cols = [updated.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in TYPED_TASKS.fields]
    return j.select(*cols)


def updated_cells(rows: DataFrame, outcomes: DataFrame, run_ts: str) -> DataFrame:
    """Sheet rows with the run's results in their cells; all other cells keep their text.

    A row with an outcome is widened to the ``SHEET_WIDTH`` columns of a whole sheet. Its old
    return ID goes, its old refund stays if there is no new one.
    """
    new = outcomes.select(*TASK_KEY, F.struct("success", "return_id", "return_status", "refund_amount", "log_message").alias("_new"))
    old = lambda i: F.get(F.col("cells"), i)
    results = {9: next_status(old(9), F.col("_new.success"), F.col("_new.return_status")), 11: F.col("_new.return_id"),
               12: F.col("_new.return_status"), 13: F.coalesce(F.col("_new.refund_amount").cast("string"), old(13)),
               14: F.lit(run_ts), 15: F.col("_new.log_message")}
    beyond = F.slice("cells", SHEET_WIDTH + 1, F.greatest(F.size("cells") - SHEET_WIDTH, F.lit(0)))
    updated = F.concat(F.array(*(results.get(i, old(i)) for i in range(SHEET_WIDTH))), beyond)
    joined = rows.join(new, TASK_KEY, "left")
    return joined.select(*TASK_KEY, F.when(F.col("_new").isNotNull(), updated).otherwise(F.col("cells")).alias("cells"))


def run_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.col("success")).alias("successful"),
                        F.count_if(~F.col("success")).alias("failed"))


def _platform_group():
    return strip_ws(blank_as_empty(F.col("platform")))


def platform_run_summary(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    j = tasks.select(*TASK_KEY, _platform_group().alias("platform")).join(outcomes, TASK_KEY, "inner")
    return j.groupBy("platform").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("failed"),
        F.sum(F.when(F.col("success"), F.col("refund_amount"))).alias("refund_total"))


def order_return_outcomes(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    j = tasks.select(*TASK_KEY, "order_id").join(
        outcomes.select(*TASK_KEY, "success", "refund_amount"), TASK_KEY, "left")
    return j.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_if(F.col("success") == F.lit(True)).alias("successful"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"),
        F.count_if(F.col("success").isNull()).alias("no_outcome"),
        F.sum(F.when(F.col("success"), F.col("refund_amount"))).alias("refund_total"))


def return_status_counts(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("status", "return_status").agg(F.count(F.lit(1)).alias("tasks"))


def outcome_listing(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes in processing order: platform groups by first task, then sheet order.

    Positions come from the distributed global ordering, so the listing is not
    funnelled through one task.
    """
    grouped = tasks.select(*TASK_KEY, "order_id", "amount", _platform_group().alias("_grp"))
    firsts = grouped.groupBy("_grp").agg(F.min(F.struct(*TASK_KEY)).alias("_first"))
    listed = (grouped.join(firsts, "_grp", "inner")
              .join(outcomes.select(*TASK_KEY, "success", "return_status", "log_message"),
                    TASK_KEY, "inner"))
    order = [F.col("_first.source_file"), F.col("_first.row_number"),
             F.col("source_file"), F.col("row_number")]
    positioned = global_positions(listed, order, "position")
    return positioned.select("position", *TASK_KEY, "order_id", "amount", "success",
                             "return_status", "log_message")
