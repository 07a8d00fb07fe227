"""Words of Arrow text columns as numpy arrays of hashes, without Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space, the only characters that end a word.
_GAPS = np.zeros(256, bool)
_GAPS[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
#: Bytes of text taken at a time; one longer text is taken alone.
_SLICE = 1 << 21


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            k = len(cls.up)
            cls.up, cls.down = (np.concatenate([have, have * np.uint64(pow(base, k, 2**64))])
                                for have, base in ((cls.up, _BASE), (cls.down, pow(_BASE, -1, 2**64))))
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of consecutive texts.

    ``first`` has one entry per text and one more: its words are ``first[i]`` to
    ``first[i + 1]``. ``start`` and ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray


def gap_bytes(*gaps: str | range) -> np.ndarray:
    """Which bytes end a word: ASCII characters, given as text or as ranges of codes."""
    found = np.zeros(256, bool)
    for some in gaps:
        found[[ord(c) for c in some] if isinstance(some, str) else list(some)] = True
    return found


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 of all texts, and where each begins, with the end of the last; a NULL text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes give equal hashes."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:len(data)])])
    return mixed_bits((sums[end] - sums[start]) * down[start])


def split_words(texts: pa.Array, gaps: np.ndarray = _GAPS, lower: bool = False) -> Words:
    """Words of a string array; a NULL text has none.

    ``gaps`` marks the ASCII characters that end a word. ``lower`` lower-cases A to Z.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    gap = gaps[data]
    # fresh[i]: byte i follows a gap or begins a text.
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = gap
    fresh[offsets] = True
    start = np.flatnonzero(~gap & fresh[:-1])
    end = np.flatnonzero(~gap & (fresh[1:] | np.append(gap[1:], True)[:len(data)])) + 1
    return Words(data, np.searchsorted(start, offsets), start, end, span_hashes(data, start, end))


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` consecutive words from each word on, and whether the text has that many."""
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + padded[i:i + n]
    last = np.repeat(words.first[1:], np.diff(words.first))
    return mixed_bits(out), np.arange(n) + k <= last


def slices(batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with a bounded amount of text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + _SLICE, "right")))
            yield batch.slice(at, to - at)
            at = to
