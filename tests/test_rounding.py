import os
import time
from decimal import Decimal

from tallyspark import schemas
from tallyspark.operators import distribution, payments, ranking
from tallyspark.plans.returns import run_version
from tallyspark.streaming.runner import read_stream, run_available


def lines(spark, amounts):
    rows = [(None, i, Decimal(a), "UPI", "CREDIT", i) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, schemas.PAYMENTS)


def test_means_are_rounded_once(spark):
    # 19,999 and 20,001 cents over 40,000 lines: just below and just above half a cent.
    below = lines(spark, ["199.99"] + ["0.00"] * 39999)
    above = lines(spark, ["200.01"] + ["0.00"] * 39999)
    mean = lambda df: payments.category_summary(df).first()["avg_amount"]
    assert (mean(below), mean(above)) == (0.0, 0.01)
    assert mean(lines(spark, ["-0.01", "0.00"])) == -0.01
    assert distribution.amount_summary(above).first()["mean"] == 0.01
    assert distribution.amount_summary(below).first()["mean"] == 0.0


def test_percentile_ranks_round_halves_up(spark):
    totals = spark.range(20001).selectExpr("id AS user_id", "cast(id AS decimal(28,2)) AS net_amount")
    top = {r.user_id: r.percentile_rank for r in ranking.top_percentile(totals).collect()}
    assert top[19983] == 99.92 and top[20000] == 100.0 and min(top) == 18000


def test_runs_in_one_second_have_their_own_versions():
    stamps = ["2026-01-05T10:00:00", "2026-01-05T10:00:00.5", "2026-01-05T10:00:00+05:30"]
    assert len({run_version(s) for s in stamps}) == 3


def test_old_files_enter_a_running_stream(spark, scratch):
    source, seen = f"{scratch}/in", []
    def arrive(n, days_old):
        before = set(os.listdir(source)) if os.path.isdir(source) else set()
        lines(spark, ["1.00"] * n).coalesce(1).write.mode("append").parquet(source)
        for name in set(os.listdir(source)) - before:
            os.utime(f"{source}/{name}", (time.time() - 86400 * days_old,) * 2)
    for n, days_old in ((3, 0), (4, 30)):
        arrive(n, days_old)
        run_available(read_stream(spark, source, schemas.PAYMENTS), "append",
                      lambda batch, _: seen.append(batch.count()), f"{scratch}/checkpoint")
    assert sum(seen) == 7
