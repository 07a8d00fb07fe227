"""Physical-plan checks: work stays in the JVM and reaches the scans pruned."""

import os

import pytest

from tallyspark.plans import payments as pay
from tallyspark.plans import returns as ret
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


LAZY_JOBS = [pay.seventh_highest_imps_debit, pay.imps_debit_at_position, pay.top_imps_debits,
             pay.nth_highest_debit_per_category, pay.category_counts, pay.category_summary,
             pay.user_net_amounts, pay.monthly_net_flow, pay.monthly_category_volume,
             pay.user_month_activity, pay.user_cohorts, pay.debits_with_cohort,
             pay.cohort_member_activity, pay.user_monthly_debit_totals,
             ret.typed_task_rows, ret.return_task_intake, ret.process_returns, ret.preview_run,
             ret.classify_attempts, ret.pending_backlog_by_file, ret.extract_refund_amounts]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_the_plan(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.01")))
    for node in ("EvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark):
    tables = os.path.join(data_root(), "sf0.01")
    counts = formatted(pay.category_counts(spark, tables))
    assert "PushedFilters: [In(narration" in counts or "In(narration," in counts
    assert "ReadSchema: struct<narration:string,txn_type:string>" in counts
    flow = formatted(pay.monthly_net_flow(spark, tables))
    assert "IsNotNull(txn_time)" in flow
    assert "narration" not in flow.split("ReadSchema:")[1].split("\n")[0]
    nth = formatted(pay.seventh_highest_imps_debit(spark, tables))
    assert "EqualTo(narration,IMPS)" in nth and "EqualTo(txn_type,DEBIT)" in nth


def test_top_k_is_bounded(spark):
    tables = os.path.join(data_root(), "sf0.01")
    for job in (pay.imps_debit_at_position, pay.top_imps_debits, pay.seventh_highest_imps_debit):
        assert "TakeOrderedAndProject" in plan_of(job(spark, tables))
    assert "WindowGroupLimit" in plan_of(pay.nth_highest_debit_per_category(spark, tables))
