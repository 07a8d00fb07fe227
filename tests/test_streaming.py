import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyspark import schemas
from tallyspark.operators import cohorts, outcomes as oc, payments as pay, tasks as tk, writeback as wb
from tallyspark.streaming import payments as sp, returns as sr
from tests.conftest import data_root
from tests.duckcheck import canon

RUN_TS = "2026-01-05T00:00:00"


def split_into(table: pa.Table, folder: str, parts: int, start: int = 0, stop: int | None = None,
               prefix: str = "part"):
    """Write slices of ``table`` as files with increasing modification times."""
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts)[start:stop]:
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        t = 1_700_000_000 + i * 10
        os.utime(path, (t, t))


def arrival_order(folder):
    """File names by modification time: the order a feed delivers them in."""
    return sorted(os.listdir(folder), key=lambda n: os.path.getmtime(os.path.join(folder, n)))


def rows(df):
    return canon([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("job,batch,result", [
    (sp.run_category_counts, pay.category_counts, ""),
    (sp.run_user_net_amounts, pay.user_net_amounts, "totals"),
    (sp.run_monthly_net_flow, pay.monthly_net_flow, "flow"),
    (sp.run_cohort_active_users, cohorts.cohort_active_users, "cells"),
], ids=["category_counts", "user_net_amounts", "monthly_net_flow", "cohort_active_users"])
def test_payment_streams_survive_restart(spark, job, batch, result):
    table = pq.read_table(os.path.join(data_root(), "sf0.01", "payments.parquet"))
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="work-")
    split_into(table, source, 6, 0, 3)
    first = sp.stream_job(spark, job, source, work, result, max_files=1)
    seen = spark.read.schema(schemas.PAYMENTS).parquet(source)
    assert rows(first) == rows(batch(seen))
    split_into(table, source, 6, 3, None)
    final = sp.stream_job(spark, job, source, work, result, max_files=1)
    whole = spark.read.parquet(os.path.join(data_root(), "sf0.01", "payments.parquet"))
    assert rows(final) == rows(batch(whole))


def _attempt_files(spark, folder):
    """The attempts split into files, then a late redelivery and a second capture."""
    table = pq.read_table(os.path.join(data_root(), folder, "return_attempts.parquet"))
    source = tempfile.mkdtemp(prefix="att-")
    split_into(table, source, 4)
    late = table.slice(0, 40)
    pq.write_table(late, os.path.join(source, "late-copies.parquet"))
    os.utime(os.path.join(source, "late-copies.parquet"), (1_800_000_000, 1_800_000_000))
    # A second, different capture for a few keys: same rows, captured a day later (made up).
    second = table.slice(40, 5).to_pylist()
    for r in second:
        r["captured_at"] = r["captured_at"] + datetime.timedelta(days=1)
    pq.write_table(pa.Table.from_pylist(second, schema=table.schema), os.path.join(source, "z-second.parquet"))
    os.utime(os.path.join(source, "z-second.parquet"), (1_800_000_100, 1_800_000_100))
    return source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_returns_equal_batch(spark, folder):
    tables = os.path.join(data_root(), folder)
    source = _attempt_files(spark, folder)
    names = arrival_order(source)
    staged = tempfile.mkdtemp(prefix="stage-")
    work = tempfile.mkdtemp(prefix="work-")
    for name in names[:2]:
        os.link(os.path.join(source, name), os.path.join(staged, name))
    sr.incremental_job(spark, tables, work, staged, max_files=1, run_ts=RUN_TS)
    for name in names[2:]:
        os.link(os.path.join(source, name), os.path.join(staged, name))
    sr.incremental_job(spark, tables, work, staged, max_files=1, run_ts=RUN_TS)
    sr.incremental_job(spark, tables, work, staged, max_files=1, run_ts=RUN_TS)

    sheet = spark.read.parquet(os.path.join(tables, "return_sheet_rows.parquet"))
    attempts = spark.read.schema(schemas.ATTEMPTS).parquet(staged)
    failures = spark.read.parquet(os.path.join(tables, "login_failures.parquet"))
    typed = tk.typed_task_rows(sheet)
    outs = oc.process_returns(tk.pending_tasks(typed), attempts, failures)
    expected = wb.apply_results(typed, outs, RUN_TS)
    assert rows(sr.latest_tasks(spark, work)) == rows(expected)
    assert rows(sr.latest_summary(spark, work)) == rows(wb.run_summary(outs))


def test_sheets_uploaded_between_starts_enter_with_their_earlier_captures(spark):
    tables = os.path.join(data_root(), "sf0.001")
    sheet = pq.read_table(os.path.join(tables, "return_sheet_rows.parquet"))
    failures = spark.read.parquet(os.path.join(tables, "login_failures.parquet"))
    attempts = spark.read.schema(schemas.ATTEMPTS).parquet(os.path.join(tables, "return_attempts.parquet"))
    work, early, whole = (tempfile.mkdtemp(prefix="work-") for _ in range(3))
    pq.write_table(sheet.slice(0, sheet.num_rows // 3), os.path.join(early, "return_sheet_rows.parquet"))
    pq.write_table(sheet, os.path.join(whole, "return_sheet_rows.parquet"))
    for folder in (early, whole, whole):
        typed = tk.typed_task_rows(spark.read.parquet(os.path.join(folder, "return_sheet_rows.parquet")))
        stream = sr.read_stream(spark, os.path.join(tables, "return_attempts.parquet"), schemas.ATTEMPTS)
        sr.run_incremental(spark, typed, failures, stream, work, RUN_TS)
        outs = oc.process_returns(tk.pending_tasks(typed), attempts, failures)
        assert rows(sr.latest_tasks(spark, work)) == rows(wb.apply_results(typed, outs, RUN_TS))
        assert rows(sr.latest_summary(spark, work)) == rows(wb.run_summary(outs))


def test_login_failures_logged_between_starts_end_their_tasks(spark):
    tables, work = os.path.join(data_root(), "sf0.01"), tempfile.mkdtemp(prefix="work-")
    typed = tk.typed_task_rows(spark.read.parquet(os.path.join(tables, "return_sheet_rows.parquet")))
    attempts = spark.read.schema(schemas.ATTEMPTS).parquet(os.path.join(tables, "return_attempts.parquet"))
    early = spark.read.parquet(os.path.join(tables, "login_failures.parquet"))
    placed = oc.process_returns(tk.pending_tasks(typed), attempts, early).where("return_status = 'Return Placed'")
    # Made-up failure of a session whose tasks had got their returns placed.
    name = placed.agg({"source_file": "min"}).first()[0]
    late = early.unionByName(spark.createDataFrame([(name, " FLIPKART ", datetime.datetime(2026, 1, 4))], schemas.LOGIN_FAILURES))
    summaries = []
    for failures in (early, late, late):
        stream = sr.read_stream(spark, os.path.join(tables, "return_attempts.parquet"), schemas.ATTEMPTS)
        sr.run_incremental(spark, typed, failures, stream, work, RUN_TS)
        outs = oc.process_returns(tk.pending_tasks(typed), attempts, failures)
        assert rows(sr.latest_tasks(spark, work)) == rows(wb.apply_results(typed, outs, RUN_TS))
        summaries.append(rows(sr.latest_summary(spark, work)))
        assert summaries[-1] == rows(wb.run_summary(outs))
    assert summaries[0] != summaries[1] == summaries[2]


def test_captures_that_differ_in_little_stay_apart(spark):
    t = datetime.datetime(2024, 1, 1)
    # Made-up captures: NULL beside empty text, and values that run into each other.
    some = [("f", 1, t, None, None, None, None), ("f", 1, t, "", None, None, None), ("f", 1, t, None, None, "", None),
            ("f", 1, t, "a", None, "bc", None), ("f", 1, t, "ab", None, "c", None), ("f", 1, t, "a1:b", None, None, None),
            ("f", 1, t + datetime.timedelta(microseconds=1), "a", None, "bc", None), ("f", 1, t, "-", None, None, None),
            ("f", 11, t, None, None, None, None), ("f1", 1, t, None, False, None, None), ("f1", 1, t, None, None, "false", None)]
    table = spark.createDataFrame(some * 2, schemas.ATTEMPTS)
    assert rows(sr.distinct_captures(table)) == rows(table.distinct()) and sr.distinct_captures(table).count() == len(some)


def test_deduplicated_captures(spark):
    source = _attempt_files(spark, "sf0.01")
    work = tempfile.mkdtemp(prefix="work-")
    staged = tempfile.mkdtemp(prefix="stage-")
    names = arrival_order(source)
    for name in names[:3]:
        os.link(os.path.join(source, name), os.path.join(staged, name))
    sr.deduplication_job(spark, staged, work, max_files=1)
    for name in names[3:]:
        os.link(os.path.join(source, name), os.path.join(staged, name))
    got = sr.deduplication_job(spark, staged, work, max_files=1)
    everything = spark.read.schema(schemas.ATTEMPTS).parquet(staged)
    assert rows(got) == rows(everything.distinct())
