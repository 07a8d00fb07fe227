import hashlib
import re

import duckdb
import numpy as np

from tallyspark.llm.private import KINDS, pattern_spans, private_spans, tagged_spans
from tallyspark.llm.tagger import Tagger

# All personal data below is made up for these tests.
CLOSE = [
    "a.b@c.d.e f@g h@i.j@k.l @x.y +49 (30) 1234-5678. +1-2", "1.2.3.4.5 256.1.1.1 0255.1.1.01 1.2.3 11.22.33.44",
    "4111 1111 1111 1111 4111 1111 1111 1112 4111-1111-1111-1111 2", "é😀 x@y.zé@q.w", "+12345678901234567 +1 (343) 555-6039",
    "x@y", "a@b.c@d.e.f", "1" * 500, "9" * 30 + ".1.1.1", "", None, "%@a.b..c", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1",
]


def spans_by_hand(text):
    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            d = int(d) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, keep) in enumerate(rules) for m in re.finditer(pattern, text) if keep(m))


def test_patterns_equal_a_plain_search(sf001):
    texts = [t for t, in duckdb.sql(f"SELECT text FROM '{sf001}/documents.parquet'").fetchall()]
    for text in [t or "" for t in CLOSE] + texts:
        assert pattern_spans(text) == spans_by_hand(text), text[:200]


def test_gradients_equal_differences():
    draw = np.random.default_rng(3)
    tagger = Tagger(6, 3, hidden=4)
    tagger.weights = {k: v.astype(np.float64) + draw.normal(size=v.shape) * 0.1 for k, v in tagger.weights.items()}
    x, y = draw.integers(0, 6, (5, 7)), draw.integers(0, 3, (5, 7))
    found, _ = tagger.gradients(x, y)
    for name, weight in tagger.weights.items():
        at = tuple(draw.integers(0, n) for n in weight.shape)
        losses = []
        for change in (1e-2, -2e-2):
            weight[at] += change
            losses.append(tagger.gradients(x, y)[1])
        weight[at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - found[name][at]) < 1e-3, name


def test_texts_without_any_label():
    tagger = Tagger(24, len(KINDS) + 1)
    tagger.weights["bias"][0] = 50
    assert tagged_spans(["no digit here", "", "one 1"], tagger) == [[], [], []]


def test_added_spans_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    bare = "thnd of the (343) 555-6039 and er. the on thatea of"
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate([*CLOSE, bare, "plain words only"])], docs.schema)
    rows = docs.unionByName(odd).collect()
    found = {r.doc_id: r for r in private_spans(docs.unionByName(odd)).collect()}
    assert len(found) == len(rows)
    extra = base = 0
    for doc_id, text in rows:
        spans = spans_by_hand(text or "")
        texts = [f"{KINDS[k]}:{s}:{e}" for s, k, e in spans]
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(texts).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        every = [s for s in row.spans.split(",") if s]
        assert set(texts) <= set(every)
        base, extra = base + len(texts), extra + len(every) - len(texts)
    assert found[10**6 + len(CLOSE)].spans == f"phone:{bare.index('(')}:{bare.index('(') + 14}"
    assert found[10**6 + len(CLOSE) + 1].spans == ""
    assert extra <= 0.1 * base
    assert private_spans(docs.limit(0)).count() == 0
