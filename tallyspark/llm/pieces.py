"""SentencePiece BPE encoding and decoding in time linear in the text.

Merging pairs by score gives every prefix of a text one encoding, so one last piece.
An automaton finds the pieces that end at each position; the last one is the piece
that stays apart from the last piece of the prefix before it when the two are merged
as a text of their own. The ids then follow backwards from the end of the text.

No piece spans a space that follows another character, nor a line break, so texts are
cut there and each distinct chunk is encoded once per task.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_documents
from tallyspark.llm.words import slices

SPACE = "▁"
END_ID = 2
_CHUNK = re.compile(r" *[^ \n]+|\n| +")
#: Entries kept before a cache starts anew; longer chunks aren't kept.
_CACHED, _CACHED_CHARS = 300_000, 64


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and no text rewriting."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.text[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.bytes = {i: b for b, i in self.byte_ids.items()}
        self.silent = {i for i in ids if model.is_control(i)}
        special = self.silent | set(self.bytes) | {i for i in ids if model.is_unknown(i) or model.is_unused(i)}
        self.scores = {self.text[i]: model.get_score(i) for i in ids if i not in special}
        self.automaton = ahocorasick.Automaton()
        for i in ids:
            # A piece that its own merges never reach can't occur in an encoding.
            if i not in special and self._merged(self.text[i]) == [self.text[i]]:
                self.automaton.add_word(self.text[i], i)
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, tuple[int, str, str]] = {}
        self.packed: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) >= _CACHED:
                self.apart.clear()
            a, b = self.text[left], self.text[right]
            found = self.apart[left, right] = self._merged(a + b) == [a, b]
        return found

    def _chunk_ids(self, chunk: str) -> list[int]:
        # last[i]: last piece of the first i characters; -1 where no piece may join, at
        # the start and after a character that is in no piece.
        last, text = [-1] * (len(chunk) + 1), self.text
        for end, piece in self.automaton.iter(chunk):
            before = last[end + 1 - len(text[piece])]
            if before < 0 or self._stay_apart(before, piece):
                last[end + 1] = piece
        ids, at = [], len(chunk)
        while at:
            piece = last[at]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= len(text[piece])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without an end id. An empty text has none."""
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit words."""
        out = []
        for chunk in self._cut(text):
            found = self.packed.get(chunk)
            if found is None:
                found = np.array(self._chunk_ids(chunk.replace(" ", SPACE)), np.int32).tobytes()
                if len(chunk) <= _CACHED_CHARS:
                    if len(self.packed) >= _CACHED:
                        self.packed.clear()
                    self.packed[chunk] = found
            out.append(found)
        return b"".join(out)

    @staticmethod
    def _cut(text: str) -> list[str]:
        return _CHUNK.findall(" " + text.replace(SPACE, " ")) if text else []

    def _surface(self, ids: list[int]) -> str:
        out, run = [], bytearray()
        for i in ids:
            if i in self.bytes:
                run.append(self.bytes[i])
            else:
                out += [_lenient(run), "" if i in self.silent else self.text[i].replace(SPACE, " ")]
                run.clear()
        return "".join(out) + _lenient(run)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; the space put before the first word is taken off again."""
        first = next((i for i in ids if i not in self.silent), None)
        return self._surface(ids)[first is not None and self.text[first].startswith(SPACE):]

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids with the end id, SHA-256 of the ids and of the decoded text."""
        counts, ids, words = 0, [], []
        for chunk in self._cut(text):
            found = self.chunks.get(chunk)
            if found is None:
                own = self._chunk_ids(chunk.replace(" ", SPACE))
                found = len(own), " ".join(map(str, own)), self._surface(own)
                if len(chunk) <= _CACHED_CHARS:
                    if len(self.chunks) >= _CACHED:
                        self.chunks.clear()
                    self.chunks[chunk] = found
            counts += found[0]
            ids.append(found[1])
            words.append(found[2])
        ids.append(str(END_ID))
        return (counts + 1, hashlib.sha256(" ".join(ids).encode()).hexdigest(),
                hashlib.sha256("".join(words).removeprefix(" ").encode()).hexdigest())


def _lenient(run: bytearray) -> str:
    """Bytes as text, each byte that isn't part of a character as U+FFFD."""
    out = ""
    while run:
        try:
            return out + run.decode()
        except UnicodeDecodeError as wrong:
            out += run[:wrong.start].decode() + "�"
            run = run[wrong.start + 1:]
    return out


@cache
def codec(model_file: str) -> PieceCodec:
    """One codec per Python worker."""
    return PieceCodec(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the ids of each text, end id included, in a new column ``ids``.

    A NULL text counts as empty and has the end id alone. An existing column ``ids``
    is replaced.
    """
    kept = docs.drop("ids")

    def encode(batches):
        end = np.int32(END_ID).tobytes()
        for batch in slices(batches):
            packed = [codec(model_file).encode_packed(t or "") + end for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return kept.mapInArrow(encode, kept.withColumn("ids", F.lit(None).cast("array<int>")).schema)


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text.

    A NULL text counts as empty. Every row gives one row, repeated ones too.
    """
    def digest(batches):
        for batch in batches:
            found = [codec(model_file).digests(t or "") for t in batch.column(1).to_pylist()]
            n, ids, text = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table."""
    return piece_digests(read_documents(spark, tables_dir), default_model())
