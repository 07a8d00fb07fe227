"""Token-id files: texts encoded in id order, written as compressed blocks, read back.

The files are Parquet with one row per block of ids: the part of the corpus, the block's
place in it, the number of ids, their CRC-32 and the range coder's output (``coder``).
Blocks decode by themselves. An index beside them has one row per document.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.coder import BLOCK, decode_blocks, encode_blocks
from tallyspark.llm.corpus import in_key_order, read_documents
from tallyspark.llm.words import gap_bytes, slices, span_hashes, text_bytes
from tallyspark.session import fresh_dir

END_ID = 2
#: Most blocks coded in step; more use the processor better and take more memory.
TOGETHER = 2048
_GAPS = gap_bytes(" ", range(9, 14))
_PLAIN = gap_bytes(range(48, 58), range(65, 91), range(97, 123))
_MARKS = gap_bytes(range(33, 127)) & ~_PLAIN
#: White space beyond ASCII, which byte-level BPE cuts like the other.
_WIDE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
#: Known pieces at most, in about 40 bytes each.
_CACHED = 2_000_000


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts so that byte-level BPE encodes the pieces as it encodes the whole.

    It cuts texts before merging, never inside a word, and gives a word the white-space
    character before it. So a piece begins there, where white space begins, and where a mark
    follows a letter or digit.
    """
    gap = np.append(_GAPS[data], False)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.append(True, gap[:-1])
    cut = first | (gap & ~before) | (gap & ~np.append(gap[1:], True) & ~np.append(first[1:], True))
    cut[1:-1] |= _PLAIN[data[:-1]] & _MARKS[data[1:]]
    return np.flatnonzero(cut[:-1])


class ByteEncoder:
    """Ids of the tokenizers library; each distinct piece of text is encoded once.

    Pieces are told apart by 64-bit hashes.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        special = (re.escape(token.content) for token in self.library.get_added_tokens_decoder().values())
        #: Texts that can't be cut this way: with special tokens or white space beyond ASCII.
        self.whole = "|".join([_WIDE, *special])
        # Byte-level BPE writes each byte as one character.
        self.widths = np.array([len(self.library.id_to_token(i) or "") for i in range(self.library.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        # Hashes are sorted; ``entries`` tells which start and size are theirs. The first entry is the
        # end id, under the hash of no bytes, which no piece has.
        self.known, self.entries, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int32), np.array([END_ID], np.uint16)
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        # The library encodes each piece of a list by itself; a list costs less than as many texts.
        # It is faster without telling which ids are whose, which their bytes tell as well.
        lists = [pieces[i:i + 1000] for i in range(0, len(pieces), 1000)]
        found = self.library.encode_batch_fast(lists, is_pretokenized=True, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint16)
        done, ends = np.cumsum(self.widths[ids]), np.cumsum([len(piece.encode()) for piece in pieces])
        last = np.searchsorted(done, ends)
        if last[-1] + 1 == len(ids) and (done[last] == ends).all():
            sizes = np.diff(last, prepend=-1)
        else:  # the tokenizer changes texts
            found = self.library.encode_batch(lists, is_pretokenized=True, add_special_tokens=False)
            sizes = np.concatenate([np.bincount(x.word_ids, minlength=len(some)) for x, some in zip(found, lists, strict=True)])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.entries = np.insert(self.entries, at, len(self.sizes) + order)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with an end id, and how many each has."""
        data, offsets = text_bytes(texts)
        cuts = _pieces(data, offsets)
        ends = np.append(cuts[1:], len(data))[:len(cuts)]
        codes, hashes = pd.factorize(span_hashes(data, cuts, ends).view(np.int64))
        if len(self.known) > _CACHED:
            self._forget()
        new = np.flatnonzero(self.known[np.searchsorted(self.known[:-1], hashes)] != hashes)
        if len(new):
            whole = data.tobytes()
            at = np.empty(len(hashes), np.int64)
            at[codes[::-1]] = cuts[::-1]
            to = np.empty(len(hashes), np.int64)
            to[codes[::-1]] = ends[::-1]
            self._learn(hashes[new], [whole[a:b].decode() for a, b in zip(at[new].tolist(), to[new].tolist(), strict=True)])
        entry = self.entries[np.searchsorted(self.known, hashes)][codes]
        owned = np.searchsorted(cuts, offsets)
        entry = np.insert(entry, owned[1:], 0)
        owned = owned + np.arange(len(owned))
        starts, sizes = self.starts[entry], self.sizes[entry]
        counts = np.add.reduceat(sizes, owned[:-1]) if len(texts) else np.zeros(0, np.int64)
        odd = pc.match_substring_regex(texts, self.whole).fill_null(False).to_numpy(zero_copy_only=False)
        ids = self.ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        if odd.any():
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(odd).tolist():
                whole = self.library.encode(texts[i].as_py(), add_special_tokens=False).ids
                parts[i] = np.array([*whole, END_ID], np.uint16)
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return ids, counts


@cache
def encoder(path: str) -> ByteEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteEncoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_COLUMNS = {"part": pa.int32(), "place": pa.int64(), "n_ids": pa.int32(), "crc": pa.int64(), "code": pa.binary(),
            "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int64())}
SCHEMA = "part int, place long, n_ids int, crc long, code binary, doc_ids array<long>, ends array<long>"


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of all texts to ``path``, in ascending ``doc_id`` order.

    An end id follows each document; a NULL text has nothing else. Rows that share an id
    follow each other, in an order that their texts decide. A block's row also
    names the documents that end in it and where, counted in ids from the part's start.
    """
    def write(batches):
        part, place, done, waiting, docs_, ends = TaskContext.get().partitionId(), 0, 0, [], [], []

        def blocks(ids: np.ndarray):
            nonlocal place, done, docs_, ends
            for first in range(0, len(ids), TOGETHER * BLOCK):
                rows = []
                for n, crc, code in encode_blocks(ids[first:first + TOGETHER * BLOCK]):
                    done += n
                    k = int(np.searchsorted(ends, done, "right"))
                    rows.append((part, place, n, crc, code, docs_[:k], ends[:k]))
                    docs_, ends, place = docs_[k:], ends[k:], place + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), _COLUMNS.values(), strict=True)], names=list(_COLUMNS))

        total, held = 0, 0
        for batch in slices(batches):
            ids, counts = encoder(tokenizer).encode(batch.column("text"))
            waiting.append(ids)
            docs_ += batch.column("doc_id").to_pylist()
            ends += (total + np.cumsum(counts)).tolist()
            held, total = held + len(ids), total + len(ids)
            if held >= TOGETHER * BLOCK:
                ids = np.concatenate(waiting)
                whole = len(ids) // (TOGETHER * BLOCK) * TOGETHER * BLOCK
                yield from blocks(ids[:whole])
                waiting, held = [ids[whole:]], len(ids) - whole
        if held:
            yield from blocks(np.concatenate(waiting))

    in_key_order(docs.select("doc_id", "text"), "doc_id", "text").mapInArrow(write, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ids back: per document ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the document's ids as little-endian 32-bit words. A damaged block
    raises an error.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = {r["part"]: r["offset"] for r in totals.select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")).collect()}

    def read(batches):
        part, at, rest = None, 0, np.zeros(0, np.uint16)
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(first, TOGETHER)
                columns = {c: some.column(c).to_pylist() for c in some.schema.names}
                ids = decode_blocks(list(zip(columns["n_ids"], columns["crc"], columns["code"], strict=True)))
                rows, used = [], 0
                for own, n, doc_ids, ends in zip(*(columns[c] for c in ("part", "n_ids", "doc_ids", "ends")), strict=True):
                    if own != part:
                        part, at, rest = own, 0, np.zeros(0, np.uint16)
                    block, used = ids[used:used + n], used + n
                    held = np.concatenate([rest, block])
                    start = at
                    for doc_id, end in zip(doc_ids, ends, strict=True):
                        one = held[start - at:end - at]
                        rows.append((doc_id, offsets[part] + start, len(one), zlib.crc32(one.astype("<u4").tobytes())))
                        start = end
                    at, rest = start, held[start - at:]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*rows, strict=True)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.repartition("part").sortWithinPartitions("part", "place").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token ids and read it back."""
    path = fresh_dir(spark, "tokens")
    write_tokens(read_documents(spark, tables_dir), default_tokenizer(), path)
    return read_tokens(spark, path)
