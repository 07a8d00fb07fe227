import datetime
import os
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators import bookings, cohorts, distribution, movements, payments as pay, ranking
from tallyspark.plans import payments as plans
from tests.conftest import data_root
from tests.duckcheck import assert_same

CASES = [
    ("seventh_highest_imps_debit", ranking.SEVENTH_HIGHEST_IMPS_DEBIT_SQL),
    ("imps_debit_at_position", ranking.IMPS_DEBIT_AT_POSITION_SQL),
    ("top_imps_debits", ranking.TOP_IMPS_DEBITS_SQL),
    ("nth_highest_debit_per_category", ranking.NTH_HIGHEST_DEBIT_PER_CATEGORY_SQL),
    ("top_decile_users", ranking.TOP_DECILE_USERS_SQL),
    ("top_percentile_users", ranking.TOP_PERCENTILE_USERS_SQL),
    ("user_percent_ranks", ranking.USER_PERCENT_RANKS_SQL),
    ("category_counts", pay.CATEGORY_COUNTS_SQL),
    ("category_summary", pay.CATEGORY_SUMMARY_SQL),
    ("user_net_amounts", pay.USER_NET_AMOUNTS_SQL),
    ("user_category_net_amounts", pay.USER_CATEGORY_NET_AMOUNTS_SQL),
    ("dataset_profile", pay.DATASET_PROFILE_SQL),
    ("distinct_users", pay.DISTINCT_USERS_SQL),
    ("monthly_category_volume", pay.MONTHLY_CATEGORY_VOLUME_SQL),
    ("monthly_net_flow", pay.MONTHLY_NET_FLOW_SQL),
    ("repeated_payment_lines", pay.REPEATED_PAYMENT_LINES_SQL),
    ("off_vocabulary_values", pay.OFF_VOCABULARY_VALUES_SQL),
    ("load_amount_quantiles", distribution.LOAD_AMOUNT_QUANTILES_SQL),
    ("load_amount_shape", distribution.LOAD_AMOUNT_SHAPE_SQL),
    ("load_amount_histogram", distribution.LOAD_AMOUNT_HISTOGRAM_SQL),
    ("category_amount_summary", distribution.CATEGORY_AMOUNT_SUMMARY_SQL),
    ("user_cohorts", cohorts.USER_COHORTS_SQL),
    ("debits_with_cohort", cohorts.DEBITS_WITH_COHORT_SQL),
    ("user_month_activity", cohorts.USER_MONTH_ACTIVITY_SQL),
    ("debit_cohort_grid", cohorts.DEBIT_COHORT_GRID_SQL),
    ("cohort_sizes", cohorts.COHORT_SIZES_SQL),
    ("cohort_heat_cells", cohorts.COHORT_HEAT_CELLS_SQL),
    ("cohort_member_activity", cohorts.COHORT_MEMBER_ACTIVITY_SQL),
    ("cohort_retention_rates", cohorts.COHORT_RETENTION_RATES_SQL),
    ("user_monthly_debit_totals", cohorts.USER_MONTHLY_DEBIT_TOTALS_SQL),
    ("cohort_axes", cohorts.COHORT_AXES_SQL),
    ("backdated_payment_lines", bookings.BACKDATED_PAYMENT_LINES_SQL),
    ("restated_months", bookings.RESTATED_MONTHS_SQL),
    ("top_tenth_movements", movements.TOP_TENTH_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(plans, name)(spark, path), path, sql)


# Made-up payment lines for the edge cases below.
def lines(spark, amounts, txn_type="DEBIT", narration="IMPS", users=None):
    t0 = datetime.datetime(2024, 1, 1)
    rows = [(t0 + datetime.timedelta(days=i), (users[i] if users else i), None if a is None else Decimal(a),
             narration, txn_type, 1000 + i) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, schemas.PAYMENTS)


def test_two_meanings_of_nth(spark):
    df = lines(spark, ["9", "9", "8", "8", "7"])
    by_pos = ranking.nth_by_position(df, "amount", 2).collect()
    assert [r["amount"] for r in by_pos] == [Decimal("9.00")]
    dense = ranking.nth_highest(df, "amount", 2).collect()
    assert sorted(r["txn_id"] for r in dense) == [1002, 1003]
    assert ranking.nth_highest(lines(spark, [str(i) for i in range(6)]), "amount", 7).count() == 0


def test_moments_and_constant(spark):
    v = lines(spark, ["1", "2", "3", "4", "10"])
    s = distribution.amount_summary(v).first()
    assert s["variance"] == 12.5 and s["skewness"] == 1.6971 and s["kurtosis"] == 3.152
    c = distribution.amount_shape(lines(spark, ["5", "5", "5", "5"])).first()
    assert (c["skewness"], c["kurtosis"]) == (0.0, 0.0)
    two = distribution.amount_shape(lines(spark, ["5", "6"])).first()
    assert two["skewness"] is None and two["kurtosis"] is None
    h = distribution.histogram(lines(spark, ["5", "5", "5", "5"])).orderBy("bin").collect()
    assert h[0]["lower"] == 4.5 and h[-1]["upper"] == 5.5 and sum(r["count"] for r in h) == 4


def test_box_plot_and_top_bin(spark):
    v = lines(spark, ["1", "2", "3", "4", "10"])
    b = distribution.box_plot_stats(v).first()
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert (b["lower_fence"], b["upper_fence"]) == (-1.0, 7.0)
    assert (b["lower_whisker"], b["upper_whisker"]) == (1.0, 4.0)
    out = distribution.box_plot_outliers(v).collect()
    assert [(r["amount"], r["side"]) for r in out] == [(Decimal("10.00"), "high")]
    h = distribution.histogram(v).orderBy("bin").collect()
    assert h[-1]["count"] == 1 and sum(r["count"] for r in h) == 5
    assert abs(sum(r["density"] * (r["upper"] - r["lower"]) for r in h) - 1) < 1e-9


def test_cohort_matrix_case(spark):
    t = datetime.datetime
    rows = [(t(2024, 1, 3), 1, Decimal(1), "UPI", "DEBIT", 1), (t(2024, 1, 9), 1, Decimal(1), "UPI", "DEBIT", 2),
            (t(2024, 4, 2), 1, Decimal(1), "UPI", "DEBIT", 3), (t(2024, 2, 2), 2, Decimal(1), "UPI", "DEBIT", 4),
            (t(2024, 3, 2), 2, Decimal(1), "UPI", "CREDIT", 5)]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    m = {r["cohort_month"]: r for r in cohorts.cohort_matrix(df).collect()}
    assert cohorts.cohort_matrix(df).columns == ["cohort_month", "2024-01", "2024-02", "2024-04"]
    jan, feb = m[datetime.date(2024, 1, 1)], m[datetime.date(2024, 2, 1)]
    assert (jan["2024-01"], jan["2024-02"], jan["2024-04"]) == (1, 0, 1)
    assert (feb["2024-01"], feb["2024-02"], feb["2024-04"]) == (None, 1, 0)


def test_top_users_small_cases(spark):
    one = pay.user_net_amounts(lines(spark, ["5"]))
    assert ranking.top_ntile(one).count() == 1
    assert ranking.top_percentile(one).count() == 0
    amounts = ["100", "100"] + [str(i) for i in range(1, 9)]
    ten = pay.user_net_amounts(lines(spark, amounts))
    assert ranking.top_ntile(ten).count() == 1
    assert ranking.top_percentile(ten).count() == 0


def test_diagonal_equals_cohort_sizes(spark, sf001):
    txns = spark.read.parquet(os.path.join(sf001, "payments.parquet"))
    grid = cohorts.debit_cohort_grid(txns).filter(F.col("cohort_month") == F.col("active_month"))
    diag = {r["cohort_month"]: r["active_users"] for r in grid.collect()}
    sizes = {r["cohort_month"]: r["users"] for r in cohorts.cohort_sizes(txns).collect()}
    assert diag == sizes


def test_sql_on_a_registered_view(spark, sf001):
    from tallyspark.operators.sql import run_sql
    txns = spark.read.parquet(os.path.join(sf001, "payments.parquet"))
    via_sql = run_sql(txns, pay.CATEGORY_COUNTS_SQL, "payments")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, pay.category_counts(txns).collect()))


def test_half_cent_quartile_rounds_to_even(spark):
    # q1 of 1.02, 1.03, 1.04 is exactly 1.025; in doubles it comes out a hair above.
    s = distribution.amount_summary(lines(spark, ["1.02", "1.03", "1.04"])).first()
    assert s["q1"] == 1.02 and s["q3"] == 1.04 and s["median"] == 1.03


def test_ingest_rejects_another_layout(spark, scratch):
    from tallyspark.sources.tables import LayoutError
    bad_dir = os.path.join(scratch, "tables")
    # Made-up export with the amount typed as text.
    spark.createDataFrame([(datetime.datetime(2024, 1, 1), 1, "10.00", "UPI", "DEBIT", 1)],
                          "txn_time timestamp_ntz, user_id bigint, amount string, narration string, "
                          "txn_type string, txn_id bigint").write.parquet(os.path.join(bad_dir, "payments.parquet"))
    target = os.path.join(scratch, "typed")
    with pytest.raises(LayoutError):
        plans.ingest_payments(spark, bad_dir, target)
    assert not os.path.exists(target)
    path = os.path.join(data_root(), "sf0.01", "payments.parquet")
    good = plans.ingest_payments(spark, os.path.join(data_root(), "sf0.01"), os.path.join(scratch, "ok"))
    assert good.count() == spark.read.parquet(path).count()
    report = spark.read.parquet(os.path.join(scratch, "ok", "report")).first()
    expected = duckdb.sql(f"SELECT count(*), min(txn_time)::date, max(txn_time)::date FROM '{path}'").fetchall()[0]
    assert tuple(report) == expected


@pytest.mark.parametrize("change", ["narration", "order", "type"])
def test_one_file_of_another_layout_fails_the_ingest(spark, scratch, change):
    from tallyspark.sources.tables import LayoutError
    folder, target = os.path.join(scratch, "tables", "payments.parquet"), os.path.join(scratch, "typed")
    spark.read.parquet(os.path.join(data_root(), "sf0.001", "payments.parquet")).repartition(6).write.parquet(folder)
    file = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))[3]
    table = pq.read_table(os.path.join(folder, file), partitioning=None)
    # Made-up faults: a column is missing, two are swapped, ids are short numbers.
    table = {"narration": lambda: table.drop_columns(["narration"]), "order": lambda: table.select([1, 0, 2, 3, 4, 5]),
             "type": lambda: table.set_column(5, "txn_id", table["txn_id"].cast("int32", safe=False))}[change]()
    os.rename(os.path.join(folder, file), os.path.join(scratch, "aside"))
    pq.write_table(table, os.path.join(folder, "part-late.parquet"))
    with pytest.raises(LayoutError, match="part-late"):
        plans.ingest_payments(spark, os.path.join(scratch, "tables"), target)
    assert not os.path.exists(target)
