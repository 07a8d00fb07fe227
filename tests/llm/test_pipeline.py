import random

import duckdb
import numpy as np

import corpus_pipeline
from tallyspark.llm.corpus import saved


def test_planted_cases_come_through_all_stages(spark, sf001, scratch):
    # Whole documents of the table, and made-up copies, secrets and odd rows.
    rows = duckdb.sql(f"""SELECT text, lang, source FROM '{sf001}/documents.parquet'
                          WHERE length(text) BETWEEN 400 AND 3000 ORDER BY doc_id LIMIT 300""").fetchall()
    draw, (text, lang, source) = random.Random(3), rows[7]
    words = text.split(" ")
    near = " ".join([*words[:-1], "changed"])
    key = "token=" + "".join(draw.choices("abcdef0123456789", k=30))
    planted = [(9000, text, lang, source), (9001, near, lang, source), (9002, f"{rows[9][0]} {key} {rows[10][0]}", rows[9][1], None),
               (9003, None, None, None), (9004, "", "en", "s"), (9005, "12 + 3!", None, "s")]
    docs = [(i, t, l, s, len(t or ""), 99.5, f"own{i}") for i, t, l, s in [*((i, *row) for i, row in enumerate(rows)), *planted]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score double, secret_spans string")
    frame.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*frame.columns, "ids"] and dict(found.dtypes)["score"] == "double"
    kept = {}
    for row in found.collect():
        assert row.score == 99.5 and row.secret_spans == f"own{row.doc_id}"
        kept.setdefault(row.doc_id, []).append(row)
    assert len(kept.keys() & {7, 9000, 9001}) <= 1  # one of a group, unless the mix drops it
    assert not kept.keys() & {9003, 9004, 9005}
    assert all(key not in row.text for some in kept.values() for row in some)
    assert len(kept) > 150 and all(len(some) <= 3 for some in kept.values())


def test_secrets_go_and_clean_texts_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = saved(spark, stages["language"](spark, docs, sf0001), "language")
    clean = {r.doc_id: r.text for r in stages["secrets"](spark, known, sf0001).collect()}
    before = {r.doc_id: r.text for r in known.collect()}
    changed = [i for i in before if before[i] != clean[i]]
    assert before.keys() == clean.keys() and np.mean([i in changed for i in before]) < 0.5
    assert all("<secret>" in clean[i] for i in changed)
