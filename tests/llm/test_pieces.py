import hashlib
import random

import duckdb
import pytest
import sentencepiece

from tallyspark.llm.pieces import PieceCodec, default_model, encoded, piece_digests


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(default_model())


ODD = ["", " ", "  ", "a", " a  b   c ", " " * 40 + "x" + " " * 35, "\n\n a\n  b \n", "\t<s></s> <0x0A>", "▁▁x▁",
       "héé 😀😀 ​﻿ 日本語テキスト", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "\x00\x01 \x7f", "x" * 3000,
       "1234567890 3.14159", "don't  stop\r\nnow"]


def test_ids_and_texts_equal_the_library(library, codec, sf0001):
    texts = [r[0] for r in duckdb.sql(f"SELECT text FROM '{sf0001}/documents.parquet'").fetchall()]
    draw = random.Random(3)
    texts += ODD + ["".join(draw.choice(" ▁\nabetnhio.é😀") for _ in range(60)) for _ in range(2000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_any_ids_decode_like_the_library(library, codec):
    draw = random.Random(4)
    for _ in range(2000):
        ids = [draw.choice([draw.randrange(1, 300), draw.randrange(1, 32000)]) for _ in range(8)]
        assert codec.decode(ids) == library.decode(ids)


def test_digests_of_odd_rows(spark, library):
    texts = [None, *ODD, "a", "a"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in piece_digests(docs, default_model()).collect():
        ids = library.encode(texts[row.doc_id] or "") + [2]
        assert row[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    for row in encoded(docs, default_model()).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") + [2]
    assert piece_digests(docs.limit(0), default_model()).count() == 0
