"""Return-task jobs over the task sheets, captured attempts and login failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tallyspark.operators import outcomes as oc, retries, tasks as tk, writeback as wb
from tallyspark.schemas import OUTCOME_COLUMNS, OUTCOMES, TASK_KEY, TASKS, TYPED_TASKS
from tallyspark.session import fresh_dir
from tallyspark.sources.sinks import (complete_versions, read_latest, read_parts, version_path,
                                      write_part, write_table, write_tasks)
from tallyspark.sources.tables import read_attempts, read_login_failures, read_sheet_rows

RUN_TS = "2026-01-05T00:00:00"


def _typed(spark, tables_dir):
    return tk.typed_task_rows(read_sheet_rows(spark, tables_dir))


def _tasks(spark, tables_dir):
    return tk.return_task_intake(read_sheet_rows(spark, tables_dir))


def _outcomes(spark, tables_dir, order_id=None):
    return oc.process_returns(_tasks(spark, tables_dir), read_attempts(spark, tables_dir),
                              read_login_failures(spark, tables_dir), order_id=order_id)


def typed_task_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir)


def run_intake(spark: SparkSession, tables_dir: str, target: str) -> dict:
    """Type the uploaded sheet rows once and write the run's inputs below ``target``.

    ``pending`` holds the typed pending tasks, ``rejected`` the quarantined
    pending rows whose amount or item count cannot be read. Rows narrower than
    11 cells are dropped. Returns the paths and row counts.
    """
    rows = read_sheet_rows(spark, tables_dir)
    pending_path, rejected_path = f"{target}/pending", f"{target}/rejected"
    tk.return_task_intake(rows).write.mode("errorifexists").parquet(pending_path)
    tk.rejected_task_rows(rows).write.mode("errorifexists").parquet(rejected_path)
    return {"pending": pending_path, "rejected": rejected_path,
            "pending_rows": spark.read.parquet(pending_path).count(),
            "rejected_rows": spark.read.parquet(rejected_path).count()}


def return_task_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending work list, written by ``run_intake`` and read back."""
    written = run_intake(spark, tables_dir, fresh_dir(spark, "intake"))
    return spark.read.schema(TASKS).parquet(written["pending"])


def rejected_task_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.rejected_task_rows(read_sheet_rows(spark, tables_dir))


def route_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.route_platforms(_tasks(spark, tables_dir))


def platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.platform_counts(_tasks(spark, tables_dir))


def pending_backlog_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tk.pending_backlog_by_file(read_sheet_rows(spark, tables_dir))


def flag_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.flag_login_failures(_tasks(spark, tables_dir), read_login_failures(spark, tables_dir))


def triage_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.triage_tasks(_tasks(spark, tables_dir))


def classify_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.classify_attempts(_tasks(spark, tables_dir), read_attempts(spark, tables_dir))


def conflicting_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.conflicting_attempts(read_attempts(spark, tables_dir))


def extract_return_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.extract_return_ids(read_attempts(spark, tables_dir))


def extract_refund_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.extract_refund_amounts(read_attempts(spark, tables_dir))


def attempt_success_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.attempt_success_phrases(read_attempts(spark, tables_dir))


def run_outcomes(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Decide all pending tasks and write ``outcomes`` and two reports below ``target``.

    ``awaiting_attempt`` lists the tasks left pending for lack of a usable capture,
    ``conflicting_attempts`` the tasks with different captures.
    """
    attempts = read_attempts(spark, tables_dir)
    decided = oc.decide(_tasks(spark, tables_dir), attempts, read_login_failures(spark, tables_dir))
    write_table(decided, f"{target}/decided")
    decided = spark.read.schema(decided.schema).parquet(f"{target}/decided")
    write_table(oc.awaiting_rows(decided), f"{target}/awaiting_attempt")
    write_table(oc.conflicting_attempts(attempts), f"{target}/conflicting_attempts")
    write_table(oc.outcome_rows(decided), f"{target}/outcomes")
    return spark.read.schema(OUTCOMES).parquet(f"{target}/outcomes")


def process_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per task that has one, with the run's reports written beside."""
    return run_outcomes(spark, tables_dir, fresh_dir(spark, "outcomes"))


def first_order_id(tasks: DataFrame) -> str:
    """The order of the first pending task in sheet order (by file, then row)."""
    row = (tasks.filter(F.col("order_id") != F.lit(""))
           .agg(F.min(F.struct(*TASK_KEY, "order_id")).alias("m")).first()["m"])
    return "" if row is None else row["order_id"]


def orders_found_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that a run reports as not found although another page of the sheet shows them."""
    attempts = read_attempts(spark, tables_dir)
    return retries.orders_found_elsewhere(
        oc.decide(_tasks(spark, tables_dir), attempts, read_login_failures(spark, tables_dir)), attempts)


def awaiting_attempt_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending tasks marked for an attempt that have no usable capture yet.

    These are the tasks a run leaves pending: no capture arrived, or two
    different captures conflict and neither is trusted.
    """
    return oc.awaiting_attempt(_tasks(spark, tables_dir), read_attempts(spark, tables_dir),
                               read_login_failures(spark, tables_dir))


def tasks_for_order(spark: SparkSession, tables_dir: str, order_id: str | None = None) -> DataFrame:
    """Outcomes of one order's line items; by default the first pending task's order."""
    if order_id is None:
        order_id = first_order_id(_tasks(spark, tables_dir))
    return _outcomes(spark, tables_dir, order_id=order_id)


def preview_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oc.preview_run(_tasks(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.run_summary(_outcomes(spark, tables_dir))


def outcome_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.outcome_listing(_tasks(spark, tables_dir), _outcomes(spark, tables_dir))


def platform_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.platform_run_summary(_tasks(spark, tables_dir), _outcomes(spark, tables_dir))


def order_return_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.order_return_outcomes(_tasks(spark, tables_dir), _outcomes(spark, tables_dir))


def run_version(run_ts: str) -> int:
    """Snapshot version of a run: its time in UTC to the microsecond, so a replay finds it."""
    moment = datetime.fromisoformat(run_ts)
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc)
    return int(moment.strftime("%Y%m%d%H%M%S%f"))


def writeback_run(spark: SparkSession, tables_dir: str, snapshot_root: str,
                  run_ts: str = RUN_TS, dry_run: bool = False,
                  history_root: str | None = None, supported: Sequence[str] = tk.SUPPORTED_PLATFORMS,
                  order_id: str = "") -> DataFrame:
    """One return run: decide outcomes for the pending rows and write a new snapshot.

    The base is the newest complete snapshot older than this run, or the typed
    sheet rows when there is none; the new version is written next to it,
    never over it. A dry run computes the same table and writes nothing.
    Alongside the snapshot, tasks awaiting a usable capture and conflicting
    captures are reported, and with ``history_root`` the run's outcomes are
    appended to the results history. ``supported`` names the platforms the run handles,
    whatever their case and outer white space; with an ``order_id`` only that order's tasks
    get outcomes.
    """
    version = run_version(run_ts)
    if not dry_run and version in complete_versions(spark, snapshot_root):
        # A replay: the version is complete and would be rewritten identically.
        return spark.read.schema(TYPED_TASKS).parquet(version_path(spark, snapshot_root, version))
    base = read_latest(spark, snapshot_root, TYPED_TASKS, before=version)
    if base is None:
        base = _typed(spark, tables_dir)
    pending = tk.tasks_for_order(tk.pending_tasks(base), order_id)
    attempts = read_attempts(spark, tables_dir)
    decided = oc.decide(pending, attempts, read_login_failures(spark, tables_dir),
                        [name.strip().lower() for name in supported])
    updated = wb.apply_results(base, oc.outcome_rows(decided), run_ts)
    if dry_run:
        return updated
    decided.persist()
    try:
        path = write_tasks(updated, snapshot_root, version)
        reports = f"{snapshot_root.rstrip('/')}/_reports/v={version}"
        write_part(oc.awaiting_rows(decided), reports, "awaiting_attempt")
        write_part(oc.conflicting_attempts(attempts), reports, "conflicting_attempts")
        if history_root:
            append_history(oc.outcome_rows(decided), history_root, f"run-{version}", run_ts)
    finally:
        decided.unpersist()
    return spark.read.schema(TYPED_TASKS).parquet(path)


def return_run_writeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return writeback_run(spark, tables_dir, fresh_dir(spark, "tasks"), RUN_TS)


def return_run_with_options(spark: SparkSession, tables_dir: str, supported: Sequence[str] = ("flipkart", "amazon"),
                            order_id: str = "", dry_run: bool = False) -> DataFrame:
    """A write-back run for chosen platforms and, if given, one order."""
    return writeback_run(spark, tables_dir, fresh_dir(spark, "tasks"), RUN_TS, dry_run,
                         supported=supported, order_id=order_id)


def return_window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each pending task's return window ends, and whether it had closed at upload."""
    return tk.return_windows(_tasks(spark, tables_dir))


def return_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = writeback_run(spark, tables_dir, fresh_dir(spark, "tasks"), RUN_TS, dry_run=True)
    return wb.return_status_counts(snapshot)


HISTORY = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("run_ts", T.StringType())]
                       + OUTCOMES.fields)


def append_history(outcomes: DataFrame, history_root: str, run_id: str, run_ts: str) -> None:
    """Append one run's outcomes, repeats kept, as its own part of the history."""
    write_part(outcomes.select(F.lit(run_id).alias("run_id"), F.lit(run_ts).alias("run_ts"),
                               *OUTCOME_COLUMNS), history_root, f"run_id={run_id}")


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    found = read_parts(spark, history_root, HISTORY, "run_id=")
    return found if found is not None else spark.createDataFrame([], HISTORY)


def results_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of two successive runs over the same tables, repeats kept.

    The second run, a day later, starts from the first run's snapshot, so
    tasks that stayed pending get their outcomes recorded again.
    """
    work = fresh_dir(spark, "history")
    for run_ts in (RUN_TS, "2026-01-06T00:00:00"):
        writeback_run(spark, tables_dir, f"{work}/tasks", run_ts, history_root=f"{work}/history")
    return read_history(spark, f"{work}/history")
