import math
import random
import re
from collections import Counter

import pytest

from tallyspark.llm import search as s

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, places=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if bag[t])
            if score:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, row[3], -row[0]) for rank, row in enumerate(sorted(found)[:places], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block,bucket", [(500, 4096), (7, 16)])
def test_places_and_scores_equal_a_plain_search(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(s, "BLOCK", block)
    monkeypatch.setattr(s, "BUCKET", bucket)
    draw = random.Random(3)
    vocabulary = ["the", "Of", "été", "ÉTÉ", "x1", "naïve", "日本", *(f"w{i}" for i in range(80))]
    text = lambda n: " ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(draw.choice((1, 3, 40, 200)))) for i in range(400)]
    docs += [(900, docs[5][1]), (5, docs[5][1]), (None, docs[5][1]), (901, None), (902, ""), (903, " .-_ "), (904, text(30_000))]
    items = [(i, text(12)) for i in range(20)] + [(3, "THE w1-w1_w2"), (50, None), (51, "unheard"), (52, docs[5][1]), (52, docs[5][1])]
    frame = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, score long, rank int").repartition(5)
    found = s.search(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(docs, items)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert s.search(docs.limit(0), items).count() == 0
    assert s.search(docs, items.limit(0)).count() == 0
    assert s.search(docs, items).count() == 1
