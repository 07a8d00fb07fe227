"""Every job on empty tables and on tables whose nullable columns are all NULL."""

import datetime
import os

import pytest

from tallyspark import schemas
from tallyspark.__main__ import available_jobs
from tallyspark.plans import payments as pay
from tallyspark.plans import returns as ret

JOBS = sorted(available_jobs().items())


FILES = "source_file string, content binary"


def _tables(spark, root, rows):
    for name, schema in (("payments", schemas.PAYMENTS), ("payment_exports", schemas.PAYMENT_EXPORTS), ("return_sheet_rows", schemas.SHEET_ROWS),
                         ("return_attempts", schemas.ATTEMPTS), ("login_failures", schemas.LOGIN_FAILURES),
                         ("task_workbooks", FILES), ("payment_workbooks", FILES)):
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return _tables(spark, str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(scope="module")
def null_tables(spark, tmp_path_factory):
    t = datetime.datetime(2024, 1, 1)
    # Made-up rows: every column NULL that the layout allows to be NULL.
    rows = {"payments": [(None, None, None, None, None, i) for i in range(5)],
            "return_sheet_rows": [("f.xlsx", 2, [None] * 16), ("f.xlsx", 3, [None] * 10)],
            "return_attempts": [("f.xlsx", 2, t, None, None, None, None)],
            "login_failures": [("f.xlsx", "Flipkart", t)], "task_workbooks": [("f.xlsx", None)]}
    return _tables(spark, str(tmp_path_factory.mktemp("nulls")), rows)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_jobs_on_empty_and_null_tables(spark, empty_tables, null_tables, name, job):
    for root in (empty_tables, null_tables):
        df = job(spark, root)
        assert df is not None
        df.collect()


def test_empty_results_are_sensible(spark, empty_tables, null_tables):
    s = pay.load_amount_summary(spark, empty_tables).first()
    assert s["count"] == 0 and s["mean"] is None
    assert pay.load_amount_quantiles(spark, empty_tables).count() == 0
    assert pay.load_amount_histogram(spark, empty_tables).count() == 0
    r = ret.run_summary(spark, empty_tables).first()
    assert (r["total"], r["successful"], r["failed"]) == (0, 0, 0)
    nets = pay.user_net_amounts(spark, null_tables).collect()
    assert len(nets) == 1 and nets[0]["user_id"] is None and nets[0]["total_debit"] == 0
    assert pay.top_decile_users(spark, null_tables).count() == 1
    assert pay.top_percentile_users(spark, null_tables).count() == 0
