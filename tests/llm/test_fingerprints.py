import hashlib
import random

from tallyspark.llm.fingerprints import PrefixHashes, edited_neighbours, fingerprint, likeness


def test_spans_and_extensions_agree_with_the_texts():
    draw = random.Random(5)
    a = "".join(draw.choice("ab") for _ in range(300))
    b = a[:120] + "é😀" + a[120:]
    x, y = PrefixHashes(a), PrefixHashes(b)
    for _ in range(300):
        i, j = draw.randrange(300), draw.randrange(300)
        n = draw.randrange(0, 300 - max(i, j) + 1)
        assert (x.spans(i, i + n) == y.spans(j, j + n)) == (a[i:i + n] == b[j:j + n])
        brute = 0
        while i + brute < len(a) and j + brute < len(b) and a[i + brute] == b[j + brute]:
            brute += 1
        assert x.common_extension(i, y, j) == brute


def test_likeness_follows_the_shared_part():
    draw = random.Random(6)
    text = "".join(draw.choice("abcdefgh ") for _ in range(4000))
    other = "".join(draw.choice("abcdefgh ") for _ in range(4000))
    mark = lambda t: fingerprint(PrefixHashes(t))
    assert likeness(mark(text), mark(text)) == 1
    assert likeness(mark(text), mark(other)) == 0
    assert abs(likeness(mark(text), mark(text[:2000] + other[:2000])) - 0.5) < 0.07
    assert likeness(mark(text), mark(text[:1000] + "new words" + text[1000:])) > 0.85
    # 4,096 code points is where the block length doubles.
    assert likeness(mark(text), mark(text + other[:200])) > 0.85
    assert likeness(mark(""), mark("a")) == 0 and likeness(mark(""), mark("")) == 1


def test_every_document_meets_the_next_one(spark):
    texts = [None, "", "a", "😀é" * 50, "same text", "same text", "word " * 3000, "end"]
    rows = [(i * 7, t, 1.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part double").repartition(5)
    found = {r.doc_id: r for r in edited_neighbours(docs).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        own, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        row = found[i * 7]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (own == edited)
        assert (row.near_next == 1) == (own == after)
    assert edited_neighbours(docs.limit(0)).count() == 0
    assert edited_neighbours(docs.limit(1)).count() == 1
