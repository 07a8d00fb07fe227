"""Return outcomes applied incrementally as captured attempts arrive.

The state of each task is the least and the greatest of its captures, kept
by a streaming aggregation keyed by the task: a redelivered exact copy
changes neither, and a second, different capture makes them differ, which
withdraws the attempt-based outcome. In update mode each micro-batch hands
over exactly the tasks it touched, with that summary, so the batch

1. recomputes the outcome of only those tasks, and
2. publishes a new version of the task table with their outcomes, which
   holds only the changed rows (``sources.keyed``), and of the run totals.

No capture log is rescanned. The first version is the triage pass before any
capture, so rules 1 to 5 hold from the first batch on. Each start takes in the
task rows and the login failures that came since, and decides the tasks they
concern from the summaries kept so far. A replayed batch is applied again, with
the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tallyspark import schemas
from tallyspark.functions.text import platform_key
from tallyspark.operators import outcomes as oc, tasks as tk, writeback as wb
from tallyspark.operators.outcomes import ATTEMPT_COLUMNS
from tallyspark.plans.returns import RUN_TS, append_history
from tallyspark.schemas import TASK_KEY
from tallyspark.session import fresh_dir
from tallyspark.sources.keyed import KeyedTable
from tallyspark.sources.sinks import (latest_version, local_table, read_latest, read_parts, version_path, write_part,
                                      write_snapshot)
from tallyspark.sources.tables import read_login_failures, read_sheet_rows, table_path
from tallyspark.streaming.runner import read_stream, run_available

SUMMARY = "total bigint, successful bigint, failed bigint"


def distinct_captures(attempts: DataFrame) -> DataFrame:
    """Each distinct capture once; NULLs compare equal.

    Captures are told apart by a SHA-256 digest of all their values, so a stream keeps 32
    bytes of state for each, however long its page texts are.
    """
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))

    digest = F.unhex(F.sha2(F.concat(*map(part, ATTEMPT_COLUMNS)), 256))
    return attempts.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def run_deduplication(spark: SparkSession, attempts: DataFrame, out: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, out, f"batch_id={batch_id}")

    run_available(distinct_captures(attempts), "append", sink, checkpoint)


def read_capture_log(spark: SparkSession, log_root: str) -> DataFrame | None:
    """Every distinct capture appended so far, or None before the first batch."""
    return read_parts(spark, log_root, schemas.ATTEMPTS, "batch_id=")


def _empty_attempts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.ATTEMPTS)


def _results(spark: SparkSession, work: str) -> KeyedTable:
    """The published task table; ``outcome`` holds what the run decided, if it did."""
    outcome = T.StructType([f for f in schemas.OUTCOMES.fields if f.name not in TASK_KEY])
    return KeyedTable(spark, f"{work}/results", T.StructType([*schemas.TYPED_TASKS.fields, T.StructField("outcome", outcome)]), TASK_KEY)


def _outcomes(results: DataFrame) -> DataFrame:
    return results.where("outcome IS NOT NULL").select(*TASK_KEY, "outcome.*")


def run_incremental(spark: SparkSession, typed: DataFrame, failures: DataFrame, attempts: DataFrame,
                    work: str, run_ts: str = RUN_TS, history_root: str | None = None) -> None:
    """Consume the available captures and publish versions of the tasks and totals.

    Task rows that aren't in the work folder yet enter first, and captures consumed before
    their sheet came count for them. Login failures that weren't there at the last start
    change the tasks of their sheet and platform at once. With ``history_root``, each batch's
    recomputed outcomes are appended to the results history as run ``batch-<id>``, and those
    decided at a start from earlier captures as run ``start-<version>``.
    """
    base, results = KeyedTable(spark, f"{work}/base", schemas.TYPED_TASKS, TASK_KEY), _results(spark, work)
    touched_root, sessions_root, sum_root = f"{work}/touched", f"{work}/sessions", f"{work}/summary"

    def publish(rows: DataFrame, summaries: DataFrame, run_id: str | None) -> int:
        """Decide ``rows``, tasks as uploaded, and publish the next version."""
        last = latest_version(spark, sum_root)  # written last, so this version is whole
        version = max([v for v in (last, *results.versions()[-1:]) if v is not None], default=-1) + 1
        outs = oc.process_returns(tk.pending_tasks(rows), single_captures(summaries), failures)
        new = outs.select(*TASK_KEY, F.struct(*results.schema["outcome"].dataType.names).alias("outcome"))
        results.publish(wb.apply_results(rows, outs, run_ts).join(new, TASK_KEY, "left"), version, last, n_tasks)
        # Totals change by what the touched tasks count for now, less what they did before.
        total = wb.run_summary(_outcomes(results.read_keys(version, rows))).first()
        if last is not None:
            before = wb.run_summary(_outcomes(results.read_keys(last, rows))).first()
            whole = spark.read.parquet(version_path(spark, sum_root, last)).first()
            total = [w + now - then for w, now, then in zip(whole, total, before, strict=True)]
        if history_root and run_id:
            append_history(_outcomes(results.read_keys(version, summaries)), history_root, run_id, run_ts)
        write_snapshot(local_table(spark, [tuple(total)], SUMMARY), sum_root, version)
        return version

    known = base.versions()[-1] if base.versions() else None
    added = typed if known is None else _missing(typed, base.read(known))
    if known is None or not added.isEmpty():
        base.publish(added, 0 if known is None else known + 1, known)
        known = base.versions()[-1]
    n_tasks = base.read(known).count()
    sessions = oc.failed_sessions(failures)
    remembered = read_parts(spark, sessions_root, sessions.schema, "v=")
    later = sessions if remembered is None else sessions.exceptAll(remembered)
    last, due = latest_version(spark, sum_root), base.read(known)
    if last is not None:
        concerned = due.join(later, [due["source_file"] == later["source_file"], platform_key(due["platform"]) == later["_fail_key"]], "left_semi")
        due = _missing(due, results.read(last)).unionByName(concerned).dropDuplicates(TASK_KEY)
    if last is None or not due.isEmpty():
        name = f"start={0 if last is None else last + 1}"
        due = spark.read.schema(schemas.TYPED_TASKS).parquet(write_part(due, f"{work}/due-{uuid.uuid4().hex}", name))
        summaries = capture_summaries(_empty_attempts(spark))
        kept = read_parts(spark, touched_root, summaries.schema, "batch_id=")
        if kept is not None:
            summaries = kept.join(due.select(*TASK_KEY), TASK_KEY, "left_semi").groupBy(*TASK_KEY).agg(
                F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        last = publish(due, summaries, None if last is None else f"start-{last}")
    if not later.isEmpty():
        write_part(later, sessions_root, f"v={last}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The touched tasks' summaries, written once per batch and read back
        # as a plain table for the joins; later sheets find their captures here.
        batch = spark.read.parquet(write_part(batch, touched_root, f"batch_id={batch_id}"))
        publish(base.read_keys(known, batch), batch, f"batch-{batch_id}")

    run_available(capture_summaries(attempts), "update", sink, f"{work}/checkpoint", cache=False)


def capture_summaries(attempts: DataFrame) -> DataFrame:
    """Per task: least and greatest capture; equal exactly when there is one distinct capture."""
    row = F.struct(*[F.col(c) for c in ATTEMPT_COLUMNS if c not in TASK_KEY])
    return attempts.groupBy(*TASK_KEY).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))


def single_captures(summaries: DataFrame) -> DataFrame:
    """The capture of each task that has one distinct capture."""
    return summaries.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *TASK_KEY, *[F.col(f"_lo.{c}").alias(c) for c in ATTEMPT_COLUMNS if c not in TASK_KEY])


def _missing(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Task rows whose key isn't in ``known``; NULLs compare equal."""
    keys = known.select(*TASK_KEY)
    return rows.join(keys, [rows[k].eqNullSafe(keys[k]) for k in TASK_KEY], "left_anti")


def _attempt_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, path, schemas.ATTEMPTS, max_files)


def incremental_job(spark: SparkSession, tables_dir: str, work: str, attempts_path: str | None = None,
                    max_files: int | None = None, run_ts: str = RUN_TS,
                    history_root: str | None = None) -> str:
    """Run (or resume) the incremental job in ``work``; returns ``work``."""
    rows = read_sheet_rows(spark, tables_dir)
    run_incremental(spark, tk.typed_task_rows(rows), read_login_failures(spark, tables_dir),
                    _attempt_stream(spark, attempts_path or table_path(tables_dir, "return_attempts"),
                                    max_files), work, run_ts, history_root)
    return work


def deduplication_job(spark: SparkSession, source: str, work: str,
                      max_files: int | None = None) -> DataFrame:
    """Run (or resume) the de-duplication of captures at ``source``; all distinct so far."""
    run_deduplication(spark, _attempt_stream(spark, source, max_files), f"{work}/out",
                      f"{work}/checkpoint")
    found = read_capture_log(spark, f"{work}/out")
    return found if found is not None else _empty_attempts(spark)


def deduplicated_attempt_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplication_job(spark, table_path(tables_dir, "return_attempts"),
                             fresh_dir(spark, "stream-captures"))


def latest_tasks(spark: SparkSession, work: str) -> DataFrame:
    return _results(spark, work).read(latest_version(spark, f"{work}/summary")).drop("outcome")


def latest_summary(spark: SparkSession, work: str) -> DataFrame:
    return read_latest(spark, f"{work}/summary")


def process_returns_incrementally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_tasks(spark, incremental_job(spark, tables_dir, fresh_dir(spark, "stream-returns")))


def streaming_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_summary(spark, incremental_job(spark, tables_dir, fresh_dir(spark, "stream-returns")))
