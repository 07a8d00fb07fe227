"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first ``i`` code points is ``sum(code[j] * B**j) mod p``.
Differences of two prefix values, scaled by an inverse power, give the hash of any
span, so span equality costs one comparison and the longest common extension of two
positions is found by binary search. Two primes make a 62-bit hash.

A fingerprint keeps the whole text's hash and the hashes of equal-length blocks,
counted once from the start and once from the end. The block length is a power of
two, so fingerprints of texts of different length share a common grid.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import following_part, in_key_order, read_documents, saved

#: Two primes below 2**31 and a base for each.
MODULI = ((2147483647, 911382323), (2147483629, 972663749))
#: A text longer than this many code points has more than half as many blocks.
BLOCKS = 32


class _Powers:
    """Powers of a base and of its inverse, grown as longer texts arrive."""

    def __init__(self, prime: int, base: int):
        self.prime, self.bases = prime, (base, pow(base, -1, prime))
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) <= n:
            k = len(self.up)
            self.up, self.down = (
                np.concatenate([have, have * np.uint64(pow(base, k, self.prime)) % np.uint64(self.prime)])
                for have, base in zip((self.up, self.down), self.bases, strict=True))
        return self.up, self.down


_POWERS = [_Powers(*m) for m in MODULI]


class PrefixHashes:
    """Prefix hash arrays of one text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = []
        for powers in _POWERS:
            up, _ = powers.upto(self.n)
            p = np.uint64(powers.prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:self.n] % p) % p]))

    def spans(self, starts, ends) -> np.ndarray:
        """62-bit hashes of the spans [start, end); equal spans have equal hashes."""
        out = np.uint64(0)
        for powers, sums in zip(_POWERS, self.sums, strict=True):
            p = np.uint64(powers.prime)
            value = (sums[ends] + p - sums[starts]) % p * powers.upto(self.n)[1][starts] % p
            out = out << np.uint64(31) | value
        return out

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans beginning at the two positions."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            mid = (low + high + 1) // 2
            if self.spans(start, start + mid) == other.spans(other_start, other_start + mid):
                low = mid
            else:
                high = mid - 1
        return low


def _block_size(n: int) -> int:
    return 1 << max(0, (n - 1).bit_length() - (BLOCKS.bit_length() - 1)) if n else 1


def fingerprint(hashes: PrefixHashes) -> str:
    """``length:whole-text hash:block hashes``, the blocks as base64 of 32-bit words.

    A text of more than ``BLOCKS`` code points has between half as many blocks and
    ``BLOCKS``, whatever its length.
    """
    n = hashes.n
    size = _block_size(n)
    at = np.arange(0, n - size + 1, size)
    blocks = np.concatenate([hashes.spans(at, at + size), hashes.spans(n - at - size, n - at)]) >> np.uint64(31)
    return f"{n}:{int(hashes.spans(0, n)):016x}:{base64.b64encode(blocks.astype('<u4').tobytes()).decode()}"


def _coarser(blocks: np.ndarray, size: int) -> np.ndarray:
    """Hashes of blocks twice as long, joined from neighbouring ones."""
    prime, base = MODULI[0]
    even = blocks.shape[1] // 2 * 2
    (first, last), shift = (blocks[:, :even:2], blocks[:, 1:even:2]), np.uint64(pow(base, size, prime))
    # Counted from the end, the block with the higher number comes first in the text.
    return np.stack([first[0] + last[0] * shift, last[1] + first[1] * shift]) % np.uint64(prime)


def likeness(one: str, other: str) -> float:
    """Share of the longer text that both have, from two fingerprints alone.

    Blocks equal at the same distance from the start count up to some split point,
    and blocks equal at the same distance from the end count after it; the best
    split decides. That covers replaced, inserted and deleted passages. Equal texts
    give 1, an empty text beside another gives 0.
    """
    if one == other:
        return 1.0
    parts = []
    for n, _, packed in (one.split(":"), other.split(":")):
        blocks = np.frombuffer(base64.b64decode(packed), "<u4").astype(np.uint64).reshape(2, -1)
        parts.append((_block_size(int(n)), int(n), blocks))
    (size, n, a), (top, m, b) = sorted(parts, key=lambda x: x[0])
    while size < top:
        a, size = _coarser(a, size), 2 * size
    k = min(a.shape[1], b.shape[1])
    if not k:
        return 0.0
    same = a[:, :k] == b[:, :k]
    front, back = (np.concatenate([[0], np.cumsum(x)]) for x in same)
    return float(min(1.0, (front + back[::-1]).max() * size / max(n, m)))


def _compared(doc_id, text: str, hashes: PrefixHashes, following: str, after: PrefixHashes) -> tuple:
    """One result row of ``edited_neighbours``."""
    half = hashes.n // 2
    edited = text[:hashes.n - half] + following[:half]
    own, changed = fingerprint(hashes), fingerprint(PrefixHashes(edited))
    return (doc_id, hashes.n, hashlib.sha256(edited.encode()).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, fingerprint(after)), hashes.common_extension(0, after, 0))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, common_start long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                    ("near_next", pa.float64()), ("common_start", pa.int64())])
_EDGES = pa.schema([("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _along_partition(batches):
    """Compare each document with the next of its partition.

    The last document's neighbour lies in another partition, so that row carries the
    texts at both ends of the partition instead of a result.
    """
    schema = pa.schema([*_ARROW, *_EDGES])
    blank, part = (None,) * len(_EDGES), TaskContext.get().partitionId()
    first = last = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
            text = text or ""
            hashes = PrefixHashes(text)
            if last is None:
                first = text
            else:
                rows.append(_compared(*last, text, hashes) + blank)
            last = (doc_id, text, hashes)
        yield _batch(rows, schema)
    if last is not None:
        yield _batch([(last[0], *(None,) * (len(_ARROW) - 1), part, first, last[1])], schema)


def _across_partitions(batches):
    for batch in batches:
        rows = [_compared(doc_id, text, PrefixHashes(text), following, PrefixHashes(following))
                for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        yield _batch(rows, _ARROW)


def edited_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its second half replaced.

    The replacement is the start of the next document by ``doc_id`` (the first one
    follows the last), as long as the half it replaces or the whole next text.
    ``near_edited`` and ``near_next`` are the likeness of the text's fingerprint to
    the edited text's and the next text's; ``common_start`` is the exact number of
    code points the text and the next one begin with alike. A NULL text counts as
    empty. A single document follows itself. Equal ids are ordered by text. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = in_key_order(docs.select("doc_id", "text"), "doc_id", "text").mapInArrow(
        _along_partition, RESULT + ", part int, first_text string, last_text string")
    rows = saved(docs.sparkSession, rows, "fingerprints")
    edges = rows.where(F.col("part").isNotNull()).select("doc_id", "part", "first_text", "last_text")
    pairs = (edges.join(following_part(edges.select("part")), "part")
             .join(edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text")), "next_part")
             .select("doc_id", "last_text", "next_text"))
    return (rows.where(F.col("part").isNull()).drop("part", "first_text", "last_text")
            .unionByName(pairs.mapInArrow(_across_partitions, RESULT)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return edited_neighbours(read_documents(spark, tables_dir))
