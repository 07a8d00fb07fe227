import random
import re
from collections import Counter, defaultdict

from tallyspark.llm.mixing import document_mix, mix_plan, mixed


def targets_by_hand(sizes, weights, most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def check(rows, texts, weights=(1, 2, 3)):
    """rows: (doc_id, source, size, source_size, target, taken) of every document."""
    sizes, taken, target = Counter(), Counter(), {}
    for _, source, size, _, t, took in rows:
        sizes[source] += size
        taken[source] += took
        target[source] = t
        assert 0 <= took <= 3 * size
    hand = targets_by_hand(sizes, weights)
    for source, t in target.items():
        assert abs(t - hand[source]) <= 1e-6 * max(1, t)
        assert abs(taken[source] - t) <= max(5, 0.02 * t), (source, taken[source], t)


def test_whole_table_meets_its_targets(spark, sf001):
    found = document_mix(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = found.join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    check([(r.doc_id, r.source, r["size"], r.source_size, r.target, r.taken) for r in rows], None)
    assert sorted(found.collect()) == sorted(document_mix(spark, sf001).collect())


def test_odd_rows_and_the_length_profile(spark):
    draw = random.Random(2)
    rows = [(i, "w " * int(2 ** draw.uniform(0, 9)), draw.choice(["a", "b", "b", "b", "é", None]), 1.0) for i in range(3000)]
    rows += [(None, "x y", "a", 1.0), (7000, None, "only empty", 1.0), (7001, "", None, 1.0), *rows[:5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    plan = mix_plan(docs, (1, 2, 3)).collect()
    assert sum(r.n_rows for r in plan) == len(rows)
    check([(r.doc_id, r.source, r["size"] * r.n_rows, 0, r.target, r["size"] * r.n_rows * r.copies) for r in plan], None)
    before, after = defaultdict(int), defaultdict(int)
    for r in plan:
        before[r["size"] >= 64] += r["size"] * r.n_rows
        after[r["size"] >= 64] += r["size"] * r.n_rows * r.copies
    assert abs(before[True] / sum(before.values()) - after[True] / sum(after.values())) < 0.03
    out = mixed(docs, (1, 2, 3))
    assert out.columns == docs.columns
    assert out.count() == sum(r.n_rows * r.copies for r in plan)
    assert mix_plan(docs.limit(0), (1, 2, 3)).count() == 0 and mixed(docs.limit(0), (1, 2, 3)).count() == 0
