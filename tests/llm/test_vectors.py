import numpy as np

from tallyspark.llm import vectors
from tallyspark.llm.vectors import embedding_neighbours, nearest_neighbours


def by_hand(rows, asked, k=20):
    good = [(i, np.array(v, float)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, vector in good:
        if asked(q):
            scores = sorted((-float((vector * v).sum()), i) for i, v in good if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found_by_query(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(found, exact):
    assert found.keys() == exact.keys()
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) / len(exact[q]) for q in exact])


def test_recall_on_the_given_vectors(spark, sf0001, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(vectors, "PART_QUERIES", 10)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert recall(found_by_query(embedding_neighbours(spark, sf0001)), by_hand(rows, lambda i: i % 20 == 0)) >= 0.9


def test_odd_vectors_and_many_equal_ones(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 50)
    draw = np.random.default_rng(4)
    common = draw.normal(size=6).astype(np.float32).tolist()
    rows = [(i, common if i % 3 else draw.normal(size=6).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300, None), (320, [0.0] * 6), (340, [None] + [1.0] * 5), (360, [float("nan")] * 6), (380, [float("inf")] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cell int")
    found = found_by_query(nearest_neighbours(frame, frame.where("vec_id % 20 = 0")))
    exact = by_hand(rows, lambda i: i % 20 == 0)
    assert recall(found, exact) >= 0.9
    for q, near in found.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - float(np.dot(np.float64(rows[q][1]), np.float64(rows[i][1])))) < 1e-9 for i, s in near)
    few = frame.where("vec_id < 3")
    assert {q: [i for i, _ in v] for q, v in found_by_query(nearest_neighbours(few, few)).items()} == {
        q: [i for i, _ in v] for q, v in by_hand(rows[:3], lambda i: True).items()}
    assert nearest_neighbours(frame.limit(0), frame).count() == 0
