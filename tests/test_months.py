"""Back-dated lines, movements of the top tenth and trailing years on small made-up tables."""

import datetime
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark import schemas
from tallyspark.operators import bookings, movements
from tallyspark.plans import payments as plans
from tallyspark.streaming import payments as streams
from tests.duckcheck import assert_same


def made_up_lines(seed, n, users, months=7, amounts=(None, 1, 2, 3, 50)):
    """Few accounts and few amounts, so that ties, NULLs and repeated lines are common."""
    rng = random.Random(seed)
    t0 = datetime.datetime(2023, 11, 15)
    return [(rng.choice([None, *[t0 + datetime.timedelta(days=31 * rng.randrange(months))] * 9]),
             rng.choice([None, *range(users)]), rng.choice(amounts), "UPI",
             rng.choice(["DEBIT", "DEBIT", "CREDIT", "other", None]), rng.randrange(-30, 90)) for _ in range(n)]


def write_tables(folder, lines, exports=()):
    folder.mkdir()
    for name, rows, schema in (("payments", lines, schemas.PAYMENTS), ("payment_exports", exports, schemas.PAYMENT_EXPORTS)):
        columns = to_arrow_schema(schema)
        pq.write_table(pa.Table.from_pylist([dict(zip(columns.names, r, strict=True)) for r in rows], schema=columns), folder / f"{name}.parquet")
    return str(folder)


def test_movements_with_ties_nulls_and_few_accounts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(movements, "CLOSE_LOOK", 4)  # ranges are split several times
    for seed, n, users in ((1, 300, 40), (2, 60, 3), (3, 12, 12), (4, 5, 1)):
        folder = write_tables(tmp_path / str(seed), made_up_lines(seed, n, users))
        assert_same(plans.top_tenth_movements(spark, folder), folder, movements.TOP_TENTH_MOVEMENTS_SQL)


def test_last_movements_are_todays_top(spark, sf0001):
    moved = plans.top_tenth_movements(spark, sf0001).collect()
    last = {}
    for r in sorted(moved, key=lambda r: r["txn_month"]):
        assert (r["movement"] == "entered") == (last.get(r["user_id"]) != "entered")
        last[r["user_id"]] = r["movement"]
    today = {r["user_id"] for r in plans.top_percentile_users(spark, sf0001).collect()}
    assert today == {user for user, movement in last.items() if movement == "entered"} and today


def test_lines_take_the_earliest_of_overlapping_exports(spark, tmp_path):
    t = datetime.datetime(2024, 2, 3, 23)
    day = datetime.timedelta(days=1)
    # Ranges that overlap, repeat, cross zero, are empty or far wider than the others.
    exports = [(1, t, 0, 4), (2, t - 5 * day, 3, 9), (3, t + 40 * day, -20, 80), (4, t, 9, 3), (5, t - 70 * day, 9, 9), (6, t + day, 0, 4)]
    folder = write_tables(tmp_path / "t", made_up_lines(5, 400, 9), exports)
    assert plans.backdated_payment_lines(spark, folder).count() > 50
    for limit in (bookings.BROADCAST_EXPORTS, 0):
        bookings.BROADCAST_EXPORTS, before = limit, bookings.BROADCAST_EXPORTS
        try:
            assert_same(plans.backdated_payment_lines(spark, folder), folder, bookings.BACKDATED_PAYMENT_LINES_SQL)
            assert_same(plans.restated_months(spark, folder), folder, bookings.RESTATED_MONTHS_SQL)
        finally:
            bookings.BROADCAST_EXPORTS = before


def trailing_counts(table):
    """Exact numbers of accounts with a debit line in the twelve months up to each month."""
    active = {}
    for r in table.to_pylist():
        if r["txn_type"] == "DEBIT" and r["user_id"] is not None and r["txn_time"] is not None:
            active.setdefault(r["txn_time"].year * 12 + r["txn_time"].month - 1, set()).add(r["user_id"])
    return {datetime.date(m // 12, m % 12 + 1, 1): len(set().union(*(active.get(m - i, set()) for i in range(12)))) for m in active}


def assert_near(got, table):
    got, exact = {r["txn_month"]: r["users_estimate"] for r in got.collect()}, trailing_counts(table)
    assert got.keys() == exact.keys() and exact
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_trailing_years_take_in_later_lines(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "payments.parquet"))
    source, work = tmp_path / "lines", str(tmp_path / "work")
    source.mkdir()
    # Every third line comes first, so later batches add lines to all months and repeat some.
    thirds = [table.take(pa.array(range(i, table.num_rows, 3))) for i in range(3)]
    pq.write_table(thirds[0], source / "a.parquet")
    assert_near(streams.trailing_year_job(spark, str(source), work), thirds[0])
    pq.write_table(pa.concat_tables(thirds[:2]), source / "b.parquet")
    pq.write_table(thirds[2], source / "c.parquet")
    assert_near(streams.trailing_year_job(spark, str(source), work, max_files=1), table)
    (source / "a.parquet").write_bytes(b"")  # earlier lines are never read again
    assert_near(streams.trailing_year_job(spark, str(source), work), table)
