"""The approximate jobs stay within their stated error bounds."""

import math
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyspark.plans import payments as plans
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd", "sf0.1"]


def payments(folder):
    return pq.read_table(os.path.join(data_root(), folder, "payments.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, folder):
    vals = sorted(r["amount"] for r in payments(folder) if r["txn_type"] == "CREDIT" and r["amount"] is not None)
    m, eps = len(vals), 0.001
    got = plans.approx_load_amount_quantiles(spark, os.path.join(data_root(), folder)).orderBy("p").collect()
    assert [r["p"] for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    prev = None
    for r in got:
        target = math.ceil(r["p"] * m)
        positions = [k + 1 for k, v in enumerate(vals) if v == r["value"]]
        assert positions and min(abs(k - target) for k in positions) <= eps * m
        assert prev is None or r["value"] >= prev
        prev = r["value"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_five_percent(spark, folder):
    users = defaultdict(set)
    for r in payments(folder):
        bucket = users[r["narration"]]
        if r["user_id"] is not None:
            bucket.add(r["user_id"])
    got = {r["narration"]: r["users_estimate"]
           for r in plans.approx_distinct_users_by_category(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(users)
    for k, s in users.items():
        assert abs(got[k] - len(s)) <= 0.05 * len(s)


@pytest.mark.parametrize("folder", FOLDERS)
def test_threshold_within_rank_error(spark, folder):
    debit, credit = defaultdict(lambda: None), defaultdict(lambda: None)
    for r in payments(folder):
        for kind, acc in (("DEBIT", debit), ("CREDIT", credit)):
            u = r["user_id"]
            term = (r["amount"] if r["txn_type"] == kind else Decimal(0))
            acc.setdefault(u, None)
            if term is not None:
                acc[u] = term if acc[u] is None else acc[u] + term
    nets = sorted(debit[u] - credit[u] for u in set(debit) | set(credit)
                  if debit[u] is not None and credit[u] is not None)
    n, p, eps = len(nets), 0.9, 0.001
    row = plans.approx_top_percentile_threshold(spark, os.path.join(data_root(), folder)).first()
    positions = [k + 1 for k, v in enumerate(nets) if v == row["threshold"]]
    assert positions and min(abs(k - (1 + p * (n - 1))) for k in positions) <= eps * n + 1
    assert row["users_at_or_above"] == sum(1 for v in nets if v >= row["threshold"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_cells_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {(r["cohort_month"], r["active_month"]): r["active_users"]
             for r in plans.debit_cohort_grid(spark, path).collect() if r["active_users"]}
    got = {(r["cohort_month"], r["active_month"]): r["users_estimate"]
           for r in plans.approx_cohort_active_users(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
