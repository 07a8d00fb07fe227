import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import coder, tokens
from tallyspark.llm.coder import BLOCK, decode_blocks, encode_blocks
from tallyspark.llm.tokens import default_tokenizer, read_tokens, write_tokens


@pytest.mark.parametrize("n", [0, 1, BLOCK, 3 * BLOCK + 17])
def test_blocks_give_the_ids_back(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 65536, n), np.full(n, 50256), np.minimum(draw.zipf(1.3, n), 65535), np.arange(n) % 7):
        blocks = encode_blocks(ids.astype(np.uint16))
        assert (decode_blocks(blocks) == ids).all()
        for i in range(len(blocks)):  # each by itself
            assert (decode_blocks(blocks[i:i + 1]) == ids[i * BLOCK:(i + 1) * BLOCK]).all()
    if n > 1:
        assert sum(len(c) for _, _, c in blocks) < n / 4  # the last ids repeat every seven
        size, check, code = blocks[0]
        with pytest.raises(ValueError):
            decode_blocks([(size, check ^ 1, code)])


def test_encoding_looks_shares_up_for_many_steps_at_once(monkeypatch):
    calls, share = [], coder._Shares.share
    monkeypatch.setattr(coder._Shares, "share", lambda self, *at: (calls.append(1), share(self, *at))[1])
    ids = (np.arange(3 * BLOCK) ** 2 % 50_021).astype(np.uint16)
    blocks = encode_blocks(ids)
    assert len(calls) <= BLOCK / 8
    # Files that were written step by step stay readable: their code is the same.
    assert zlib.crc32(b"".join(code for _, _, code in blocks)) == 1321966124
    assert (decode_blocks(blocks) == ids).all()


def test_files_hold_what_the_library_encodes(spark, sf0001, scratch):
    texts = [t for t, in duckdb.sql(f"SELECT text FROM '{sf0001}/documents.parquet'").fetchall()]
    texts += [None, "", " ", "a<|endoftext|>b", "don't  stop\r\n\n x ", "é😀 ​\xa0 12½", "x" * 9000, "a", "a"]
    rows = [(i * 3, t, 0) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(7)
    write_tokens(docs, default_tokenizer(), f"{scratch}/tokens")
    found = sorted(map(tuple, read_tokens(spark, f"{scratch}/tokens").collect()))
    library, start = Tokenizer.from_file(default_tokenizer()), 0
    assert len(found) == len(rows)
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_tokens(docs.limit(0), default_tokenizer(), f"{scratch}/none")
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_known_pieces_give_the_same_ids_before_and_after_they_are_forgotten(monkeypatch):
    encoder, learnt = tokens.ByteEncoder(default_tokenizer()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda hashes, pieces: (learnt.append(len(pieces)), learn(hashes, pieces)))
    texts = [" ".join(f"w{i * k}é" for i in range(150)) for k in range(3)] + [None, "", "don't stop"]
    expected = [[*encoder.library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for most in (10**6, 10**6, 10):
        monkeypatch.setattr(tokens, "_CACHED", most)
        ids, counts = encoder.encode(pa.array(texts))
        assert counts.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])
    assert len(learnt) == 2 and learnt[0] == learnt[1]  # nothing is learnt twice until it is forgotten
