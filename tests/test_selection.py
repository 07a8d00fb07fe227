import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F, types as T

from tallyspark.operators import ranking, selection
from tallyspark.operators.distribution import grouped_summary


def brute_quantile(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    f = int(h // 1)
    hi = v[min(f + 1, len(v) - 1)]
    return float(v[f]) + (h - f) * (float(hi) - float(v[f]))


@pytest.mark.parametrize("buckets,exact", [(1024, 200_000), (4, 8), (2, 3)])
def test_order_statistics_with_hot_value(spark, monkeypatch, buckets, exact):
    monkeypatch.setattr(selection, "BUCKETS", buckets)
    monkeypatch.setattr(selection, "EXACT_ROWS", exact)
    rng = random.Random(7)
    # A heavy tail, many round figures, and one value holding a third of the rows.
    vals = [Decimal(rng.choice([500, 1000, 2500])) if rng.random() < 0.3 else
            Decimal(int(rng.paretovariate(1.2) * 10000)) / 100 for _ in range(3000)]
    vals += [Decimal("777.77")] * 1500 + [Decimal("-5.00"), Decimal("0.00"), Decimal("99999999.99")]
    df = spark.createDataFrame([(v,) for v in vals], T.StructType([T.StructField("x", T.DecimalType(18, 2))]))
    ks = [1, 2, 17, len(vals) // 3, len(vals) // 2, len(vals) - 1, len(vals)]
    got = selection.order_statistics(df, "x", ks)
    ordered = sorted(vals)
    for k in ks:
        assert got[k] == ordered[k - 1]
    q = selection.exact_quantiles(df, "x", (0.25, 0.5, 0.75, 0.9))
    for p in (0.25, 0.5, 0.75, 0.9):
        assert float(q[p]) == pytest.approx(brute_quantile(vals, p), abs=1e-9)


def test_two_scans_find_quartiles_beside_a_hot_value(spark, monkeypatch):
    monkeypatch.setattr(selection, "EXACT_ROWS", 2000)
    # A third of the rows hold one value, the others are spread out.
    df = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, 500).otherwise(F.pmod(F.xxhash64("id"), F.lit(10**8)) / 100)
                                     .cast("decimal(18,2)").alias("x"))
    passes, join = [], type(df).join
    monkeypatch.setattr(type(df), "join", lambda self, *a, **k: passes.append("_lo" in a[0].columns) or join(self, *a, **k))
    found = selection.exact_quantiles(df, "x", (0.25, 0.5, 0.75))
    assert sum(passes) == 1  # one pass after the sketch
    ordered = sorted(r["x"] for r in df.collect())
    for p, q in found.items():
        assert float(q) == pytest.approx(brute_quantile(ordered, p), abs=1e-9)


def test_grouped_quantiles_with_null_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 50))) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, x double")
    found = selection.grouped_quantiles(df, "x", (0.25, 0.75), ["g"]).collect()
    q = {((r["g"],), p): r[f"q{i}"] for r in found for i, p in enumerate((0.25, 0.75))}
    assert len(found) == 3
    for g in ("a", "b", None):
        vals = [x for k, x in rows if k == g]
        for p in (0.25, 0.75):
            assert q[((g,), p)] == pytest.approx(brute_quantile(vals, p))


def test_global_positions_and_ranks(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, 0, 0, 0, 1, 2, 3, rng.randint(-100, 100)])) for i in range(500)]
    rows.append((None, 0))
    df = spark.createDataFrame(rows, "user_id long, net_amount long")
    pct = {r["user_id"]: r["pct_rank"] for r in ranking.percent_ranks(df).collect()}
    key = lambda v: (v is not None, v if v is not None else 0)
    n = len(rows)
    for u, v in rows:
        smaller = sum(1 for _, w in rows if key(w) < key(v))
        assert pct[u] == pytest.approx(smaller / (n - 1))
    dec = ranking.deciles(df).collect()
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is not None, r[0] or 0))
    q, rem = divmod(n, 10)
    expect = {}
    pos = 0
    for b in range(10):
        size = q + (1 if b < rem else 0)
        for r in order[pos:pos + size]:
            expect[r[0]] = b + 1
        pos += size
    assert {r["user_id"]: r["decile"] for r in dec} == expect
    one_sort = {r["user_id"]: (r["pct_rank"], r["decile"])
                for r in ranking.percent_ranks_and_deciles(df).collect()}
    assert {u: d for u, (_, d) in one_sort.items()} == expect
    assert all(one_sort[u][0] == pytest.approx(pct[u]) for u in pct)
    top = {r["user_id"] for r in ranking.top_ntile(df).collect()}
    assert top == {u for u, b in expect.items() if b == 1}


def test_positions_split_a_hot_value(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    pos = ranking.global_positions(df, [F.col("v"), F.col("k")], partitions=8)
    got = sorted((r["k"], r["pos"]) for r in pos.collect())
    assert got == [(i, i + 1) for i in range(2000)]


def test_quartiles_of_very_many_groups(spark):
    lines = spark.range(360_000).selectExpr("concat('n', id % 120000) AS g", "CAST(id DIV 120000 AS decimal(18,2)) AS amount")
    found = grouped_summary(lines, ["g"])
    assert set(map(tuple, found.select("m", "q1", "median", "q3").collect())) == {(3, 0.5, 1.0, 1.5)}
    assert found.count() == 120_000
