import hashlib
import random
from collections import Counter

import duckdb
import pytest

from tallyspark.llm import passages


def by_hand(rows):
    counts = Counter()
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for _, words in split:
        counts.update(tuple(words[a:a + 35]) for a in range(len(words) - 34))
    out = []
    for doc_id, words in split:
        gone = set()
        for a in range(len(words) - 34):
            if counts[tuple(words[a:a + 35])] > 1:
                gone.update(range(a, a + 35))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("bucket", [None, 3])
def test_kept_words_equal_comparing_all_windows(spark, monkeypatch, sf0001, bucket):
    if bucket:  # most minimisers then have their windows dealt out one by one
        monkeypatch.setattr(passages, "BUCKET", bucket)
    draw = random.Random(8)
    say = lambda n: " ".join(f"w{draw.randrange(300)}" for _ in range(n))
    shared, edge = say(60), say(35)
    texts = [f"{say(draw.randrange(50))} {shared} {say(draw.randrange(50))}" for _ in range(30)]
    texts += [None, "", say(34), edge, f"x {edge}\n\ny", edge.replace(" ", "  "), say(10) + " " + edge[:-1], "a " * 200, "b " * 36, "c " * 35, texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(1000 + i, t) for i, t in duckdb.sql(f"SELECT doc_id, text FROM '{sf0001}/documents.parquet'").fetchall()]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, copy string")
    found = passages.without_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in found) == by_hand(rows)


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert passages.without_repeats(docs.limit(0)).count() == 0
