import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.languages import document_languages, known_languages, learn_languages, with_language
from tallyspark.llm.words import _BASE, split_words, windows


def test_words_equal_a_plain_split():
    texts = ["", None, " a b", "a b ", "é\x0bx\x1cy \xa0", "b", "a", "x" * 50 + "\n\ny", "", "a b c d e f", "b a b c d e f"]
    words = split_words(pa.array(texts)[1:])
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts[1:]]
    assert np.diff(words.first).tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end, strict=True)] == flat
    assert len(set(words.hashes.tolist())) == len(set(flat))
    found, whole = windows(words, 3)
    grams = [(tuple(p[i:i + 3]) if i + 3 <= len(p) else None) for p in plain for i in range(len(p))]
    assert whole.tolist() == [g is not None for g in grams]
    assert len({h for h, w in zip(found.tolist(), whole, strict=True) if w}) == len(set(grams) - {None})
    assert len(split_words(pa.array([], pa.string())).hashes) == 0


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) == docs.count()
    held = found[found.held_out]
    assert len(held) > 100 and (held.lang == held.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    odd = spark.createDataFrame(
        [(9001, None, "en", None, None), (9002, "12 + 3!", None, "s", 7), (9003, "", "en", "s", 0), (9004, "à", None, "s", 1),
         (9005, "qzxj kkqv wxzq " * 40, None, "s", 9), (9005, "qzxj kkqv wxzq " * 40, None, "s", 9)], docs.schema)
    kept = known_languages(docs.unionByName(odd).withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit(7)))
    assert kept.columns == [*docs.columns, "score", "lang_pred"]
    assert kept.select("score", "lang_pred").distinct().collect() == [("x", 7)]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {9001, 9002, 9003, 9005} and len(ids) >= 297
    assert known_languages(docs.limit(0)).count() == 0


def test_more_languages_than_a_mask_has_bits(spark):
    # Made-up languages: each has words from letters of its own.
    def text(i, seed):
        draw = np.random.default_rng(1000 * i + seed)
        words = ["".join(chr(0x4E00 + 20 * i + k) for k in np.random.default_rng((i, w)).integers(0, 20, 4)) for w in range(12)]
        return " ".join(draw.choice(words, 60))

    rows = [(100 * i + k, text(i, k), f"l{i:03d}") for i in range(100) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = with_language(docs.where("doc_id % 100 > 3"), learn_languages(docs.where("doc_id % 100 <= 3")))
    assert found.count() == 200 and found.where("lang = lang_pred").count() >= 198


def test_filter_agrees_with_exact_sets_of_ngrams(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL").limit(400)
    learned = learn_languages(docs)
    texts = [r.text for r in docs.select("text").collect()]
    # The same n-grams with their languages in a dictionary instead of the filter.
    grams = lambda text: [data[i:i + 4] for data in [f"  {text.lower()}  ".encode()] for i in range(len(data) - 3)]
    count = {}
    for row in docs.select("text", "lang").collect():
        own = count.setdefault(row.lang, Counter())
        own.update(grams(row.text))
    rate = {lang: {g: n / sum(c.values()) for g, n in c.items() if n >= 3} for lang, c in count.items()}
    top = Counter()
    for c in rate.values():
        for g, share in c.items():
            top[g] = max(top[g], share)
    held = {lang: {g for g, share in c.items() if share >= 0.05 * top[g]} for lang, c in rate.items()}
    exact = [max(sorted(held), key=lambda lang: sum(g in held[lang] for g in grams(text))) for text in texts]
    found, _ = learned.judge(pa.array(texts))
    assert np.mean([a == b for a, b in zip(found, exact, strict=True)]) > 0.99


@pytest.mark.parametrize("n", [1, 5])
def test_base_has_an_inverse(n):
    assert pow(_BASE, n, 2**64) * pow(_BASE, -n, 2**64) % 2**64 == 1
