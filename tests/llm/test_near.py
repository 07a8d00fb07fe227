import random

import duckdb
import pytest

from tallyspark.llm import near


def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    """Class id and number of links by comparing every two rows."""
    sets = [shingle_set(t) for _, t in rows]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 10 * common >= 8 * (len(sets[i]) + len(sets[j]) - common):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, least[find(i)], links[i]) for i, (doc_id, _) in enumerate(rows))


def family(draw, n):
    """Copies of one text with up to four words changed, so some pairs fall short."""
    base = [f"w{draw.randrange(5000)}" for _ in range(110)]
    out = []
    for _ in range(n):
        words = list(base)
        for _ in range(draw.randrange(5)):
            words[draw.randrange(110)] = f"x{draw.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("block", [None, 15])
def test_classes_and_links_equal_comparing_all_pairs(spark, monkeypatch, block):
    if block:  # several blocks for the larger families
        monkeypatch.setattr(near, "BLOCK_TEXTS", block)
        monkeypatch.setattr(near, "BLOCK_WORDS", block * 110)
    draw = random.Random(9)
    texts = [t for n in (2, 5, 60) for t in family(draw, n)]
    texts += [None, "", " ", "a b", "a  b", "a b c", "one two three four five", "one two three four five", texts[0], texts[0], "é " * 4000]
    rows = [(1000 + i, t) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, copy string, class int")
    assert sorted(map(tuple, near.near_duplicates(docs).collect())) == by_hand(rows)


def test_given_documents_and_one_of_each(spark, sf0001):
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{sf0001}/documents.parquet'").fetchall()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = by_hand(rows)
    assert sorted(map(tuple, near.near_duplicate_documents(spark, sf0001).collect())) == expected
    kept = near.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c, _ in expected})
    assert near.near_duplicates(docs.limit(0)).count() == 0 and near.one_of_each(docs.limit(0)).count() == 0
