import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyspark import schemas
from tallyspark.operators import outcomes as oc, tasks as tk, writeback as wb
from tallyspark.plans import returns as plans
from tests import brute
from tests.conftest import data_root

RUN_TS = "2026-01-05T00:00:00"
DATASETS = ["sf0.01", "odd", "sf0.1"]


def rows_of(folder, table):
    return pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).to_pylist()


def keyed(rows):
    return {(r["source_file"], r["row_number"]): r for r in rows}


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def strip_key(d):
    return {k: v for k, v in d.items() if k not in ("source_file", "row_number")}


@pytest.mark.parametrize("folder", DATASETS)
def test_typed_rows_and_intake(spark, folder):
    raw = rows_of(folder, "return_sheet_rows")
    path = os.path.join(data_root(), folder)
    got = keyed(as_dicts(plans.typed_task_rows(spark, path)))
    exp = keyed([t for t in (brute.typed(r) for r in raw) if t is not None])
    assert got == exp
    got_in = keyed(as_dicts(plans.return_task_intake(spark, path)))
    assert got_in == keyed(brute.intake(raw))


@pytest.mark.parametrize("folder", DATASETS)
def test_rejected_rows(spark, folder):
    raw = rows_of(folder, "return_sheet_rows")
    exp = {}
    for r in raw:
        t = brute.typed(r)
        if t is None or t["status"].lower() != "pending" or not t["rejected"]:
            continue
        reason = ",".join(n for n, bad in (("amount", t["amount"] is None),
                                            ("num_products", t["num_products"] is None)) if bad)
        exp[(r["source_file"], r["row_number"])] = {
            "source_file": r["source_file"], "row_number": r["row_number"],
            "amount_text": r["cells"][3], "num_products_text": r["cells"][4], "reason": reason}
    got = keyed(as_dicts(plans.rejected_task_rows(spark, os.path.join(data_root(), folder))))
    assert got == exp


@pytest.mark.parametrize("folder", DATASETS)
def test_process_returns_matches_rules(spark, folder):
    path = os.path.join(data_root(), folder)
    tasks = brute.intake(rows_of(folder, "return_sheet_rows"))
    exp = brute.decide(tasks, rows_of(folder, "return_attempts"), rows_of(folder, "login_failures"))
    got = {k: strip_key(v) for k, v in keyed(as_dicts(plans.process_returns(spark, path))).items()}
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_matches_rules(spark, folder):
    path = os.path.join(data_root(), folder)
    tasks = brute.intake(rows_of(folder, "return_sheet_rows"))
    got = {k: strip_key(v) for k, v in keyed(as_dicts(plans.preview_run(spark, path))).items()}
    assert got == brute.preview(tasks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_writeback_matches_rules(spark, folder):
    path = os.path.join(data_root(), folder)
    raw = rows_of(folder, "return_sheet_rows")
    typed = [t for t in (brute.typed(r) for r in raw) if t is not None]
    outs = brute.decide(brute.intake(raw), rows_of(folder, "return_attempts"),
                        rows_of(folder, "login_failures"))
    exp = keyed(brute.writeback(typed, outs, RUN_TS))
    got = keyed(as_dicts(plans.return_run_writeback(spark, path)))
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extraction_per_capture(spark, folder):
    path = os.path.join(data_root(), folder)
    attempts = rows_of(folder, "return_attempts")
    ids = sorted((a["source_file"], a["row_number"], a["captured_at"],
                  brute.return_id(a["confirmation_text"])) for a in attempts)
    got = sorted(tuple(r) for r in plans.extract_return_ids(spark, path).collect())
    assert got == ids
    amts = sorted((a["source_file"], a["row_number"], a["captured_at"]) + brute.refund(a["confirmation_text"])
                  for a in attempts)
    got = sorted(tuple(r) for r in plans.extract_refund_amounts(spark, path).collect())
    assert got == amts
    phr = sorted((a["source_file"], a["row_number"], a["captured_at"],
                  brute.success_phrase(a["confirmation_text"])) for a in attempts)
    assert sorted(tuple(r) for r in plans.attempt_success_phrases(spark, path).collect()) == phr


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conflicts_and_reports(spark, folder):
    path = os.path.join(data_root(), folder)
    attempts = rows_of(folder, "return_attempts")
    by_key = {}
    for a in attempts:
        by_key.setdefault((a["source_file"], a["row_number"]), []).append(tuple(sorted(a.items())))
    exp = {k: (len(set(v)), len(v)) for k, v in by_key.items() if len(set(v)) >= 2}
    got = {(r["source_file"], r["row_number"]): (r["distinct_attempts"], r["copies"])
           for r in plans.conflicting_attempts(spark, path).collect()}
    assert got == exp

    raw = rows_of(folder, "return_sheet_rows")
    tasks = brute.intake(raw)
    outs = brute.decide(tasks, attempts, rows_of(folder, "login_failures"))
    s = plans.run_summary(spark, path).first()
    assert (s["total"], s["successful"], s["failed"]) == (
        len(outs), sum(o["success"] for o in outs.values()), sum(not o["success"] for o in outs.values()))

    orders = {}
    for t in tasks:
        o = outs.get((t["source_file"], t["row_number"]))
        rec = orders.setdefault(t["order_id"], [0, 0, 0, 0, None])
        rec[0] += 1
        if o is None:
            rec[3] += 1
        elif o["success"]:
            rec[1] += 1
            if o["refund_amount"] is not None:
                rec[4] = (rec[4] or Decimal(0)) + o["refund_amount"]
        else:
            rec[2] += 1
    got = {r["order_id"]: [r["line_items"], r["successful"], r["failed"], r["no_outcome"], r["refund_total"]]
           for r in plans.order_return_outcomes(spark, path).collect()}
    assert got == orders

    listing = plans.outcome_listing(spark, path).orderBy("position").collect()
    first = {}
    for t in sorted(tasks, key=lambda t: (t["source_file"], t["row_number"])):
        first.setdefault(brute.strip(t["platform"]), (t["source_file"], t["row_number"]))
    order = sorted((first[brute.strip(t["platform"])], (t["source_file"], t["row_number"]))
                   for t in tasks if (t["source_file"], t["row_number"]) in outs)
    assert [(r["source_file"], r["row_number"]) for r in listing] == [k for _, k in order]
    assert [r["position"] for r in listing] == list(range(1, len(order) + 1))


def test_backlog_by_file(spark):
    folder = "sf0.1"
    raw = rows_of(folder, "return_sheet_rows")
    exp = {}
    for r in raw:
        rec = exp.setdefault(r["source_file"], [0, 0, 0, 0, 0])
        rec[0] += 1
        t = brute.typed(r)
        if t is None:
            rec[1] += 1
            continue
        if t["status"].lower() == "pending":
            if t["rejected"]:
                rec[3] += 1
            else:
                rec[2] += 1
                if brute.strip(t["platform"]).lower() != "flipkart":
                    rec[4] += 1
    got = {r["source_file"]: [r["sheet_rows"], r["narrow_rows"], r["pending_tasks"], r["rejected_rows"],
                              r["unsupported_tasks"]]
           for r in plans.pending_backlog_by_file(spark, os.path.join(data_root(), folder)).collect()}
    assert got == exp


# Made-up task rows and captures for the rule edge cases below.
def _task(row, platform="Flipkart", prior="", amount="500", order="OD1", log="", refund_id="",
          refund=""):
    cells = ["addr", "phone", "link", amount, "1", "2024-01-01", order, "", "10 Days", "Pending",
             platform, refund_id, prior, refund, "", log]
    return ("made-up.xlsx", row, cells)


def _capture(row, text, page="Order OD1", offered=True, error=None):
    import datetime
    return ("made-up.xlsx", row, datetime.datetime(2024, 1, 1, 0, 0, row), page, offered, text, error)


def test_rule_edge_cases(spark):
    rows = spark.createDataFrame([
        _task(2, prior="Cancelled by support", refund_id="RF3", refund="499.50"),
        _task(3, prior="Canceled"),
        _task(4, platform="Amazon", prior="Cancelled"),
        _task(5), _task(6), _task(7), _task(8), _task(9), _task(10), _task(11),
        _task(12, prior="Platform not supported"),
    ], schemas.SHEET_ROWS)
    attempts = spark.createDataFrame([
        _capture(3, "Return placed. Return ID: R9 Refund: ₹1,23,456.78"),
        _capture(5, "Return initiated. Amount: 0"),
        _capture(6, "Return placed. Refund, if due, follows"),
        _capture(7, "Return identified"),
        _capture(8, "Submitted unsuccessfully"),
        _capture(9, "Return Number 77 Amount: 12.5"),
        _capture(10, "x", page="No orders found"),
        _capture(11, "x", error="timeout"),
    ], schemas.ATTEMPTS)
    failures = spark.createDataFrame([], schemas.LOGIN_FAILURES)
    tasks = tk.return_task_intake(rows)
    got = {r["row_number"]: r for r in oc.process_returns(tasks, attempts, failures).collect()}
    assert got[2]["return_status"] == "Already Cancelled & Refunded" and got[2]["success"]
    assert got[3]["return_status"] == "Return Placed" and got[3]["return_id"] == "R9"
    assert got[3]["refund_amount"] == Decimal("123456.78")
    assert got[4]["return_status"] == "Platform not supported"
    assert got[5]["return_status"] == "Return Placed" and got[5]["refund_amount"] == Decimal("500.00")
    assert got[6]["return_status"] == "Needs human review"
    assert got[7]["return_status"] == "Needs human review" and got[7]["return_id"] == "entified"
    assert got[8]["return_status"] == "Return Placed"
    assert got[9]["refund_amount"] == Decimal("12.00") and got[9]["return_id"] == "77"
    assert got[10]["return_status"] == "Order Not Found"
    assert got[11]["log_message"] == "Error: timeout"
    assert got[12]["return_status"] == "Support Needed"

    typed = tk.typed_task_rows(rows)
    res = spark.createDataFrame([("made-up.xlsx", 2, False, None, "Not yet delivered", None, "x")],
                                schemas.OUTCOMES)
    after = {r["row_number"]: r for r in wb.apply_results(typed, res, RUN_TS).collect()}
    assert after[2]["refund_id"] == "" and after[2]["refund_amount"] == Decimal("499.50")
    assert after[2]["status"] == "Pending" and after[2]["timestamp"] == RUN_TS


def test_empty_run_summary(spark):
    empty = spark.createDataFrame([], schemas.OUTCOMES)
    s = wb.run_summary(empty).first()
    assert (s["total"], s["successful"], s["failed"]) == (0, 0, 0)


def test_writeback_idempotent(spark, scratch):
    path = os.path.join(data_root(), "sf0.01")
    first = plans.writeback_run(spark, path, scratch, RUN_TS)
    again = plans.writeback_run(spark, path, scratch, RUN_TS)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    later = plans.writeback_run(spark, path, scratch, "2026-01-06T00:00:00")
    done_before = {(r["source_file"], r["row_number"]): tuple(r) for r in first.collect()
                   if r["status"] in ("Done", "Needs Review")}
    done_after = {(r["source_file"], r["row_number"]): tuple(r) for r in later.collect()
                  if (r["source_file"], r["row_number"]) in done_before}
    assert done_after == done_before
    dry = plans.writeback_run(spark, path, scratch, "2026-01-07T00:00:00", dry_run=True)
    assert dry.count() == first.count()
    from tallyspark.sources.sinks import complete_versions
    assert 20260107000000000000 not in complete_versions(spark, scratch)


def test_history_keeps_every_run(spark, scratch):
    path = os.path.join(data_root(), "sf0.01")
    hist = f"{scratch}/history"
    plans.writeback_run(spark, path, f"{scratch}/tasks", RUN_TS, history_root=hist)
    plans.writeback_run(spark, path, f"{scratch}/tasks", "2026-01-06T00:00:00", history_root=hist)
    h = plans.read_history(spark, hist)
    first = plans.process_returns(spark, path).count()
    counts = {r["run_id"]: r["count"] for r in h.groupBy("run_id").count().collect()}
    assert counts["run-20260105000000000000"] == first
    still_pending = [r for r in h.filter(h.run_id == "run-20260105000000000000").collect()
                     if not r["success"] and "human review" not in r["return_status"].lower()]
    assert counts["run-20260106000000000000"] >= len(still_pending)


def test_intake_writes_pending_and_quarantine(spark, scratch):
    path = os.path.join(data_root(), "sf0.01")
    out = plans.run_intake(spark, path, f"{scratch}/intake")
    raw = rows_of("sf0.01", "return_sheet_rows")
    assert out["pending_rows"] == len(brute.intake(raw))
    assert out["rejected_rows"] == plans.rejected_task_rows(spark, path).count()
    with pytest.raises(Exception):
        plans.run_intake(spark, path, f"{scratch}/intake")
