"""Adaptive context-mixing range coder for token ids, many blocks in step.

Two memories predict each id: the id that last followed the same two ids (order 2) and
the one that last followed the same id (order 1). One adaptive distribution mixes them
with order 0: its symbols are "order 2 was right", "order 1 was right" and, for any other
id, the number of its bits. A second distribution, kept for each number of bits, codes the
next three; the bits below follow as they are. All counts start afresh in each block.

Blocks are independent, so numpy codes the same position of all blocks at once. Ranges are
whole numbers below 2**49, kept as doubles: they hold them exactly and divide them faster.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a block, and slots for remembered contexts.
BLOCK = 4096
_SLOTS = 1 << 11
#: Bits below the leading one that are predicted, and bits of the sums of both frequencies.
#: With the up to 12 bits that follow as they are, an id takes 32 bits of the range at most.
_NEXT, _MIX, _HEAD = 3, 12, 8
#: Steps after which the mixed shares follow their counts; encoders look that far ahead.
_GROUP = 16
_WORD, _LOW = 2.0 ** 16, 2.0 ** 32
_SIZE = np.array([i.bit_length() for i in range(1 << 16)], np.int64)
#: By kind (two for the memories, then one for each number of bits): number of bits, free
#: bits at the end, mask of the predicted ones, and value of the leading one.
_BITS = np.maximum(np.arange(19) - 2, 0)
_FREE = np.maximum(_BITS - 1 - _NEXT, 0)
_MASK = (1 << np.clip(_BITS - 1, 0, _NEXT)) - 1
_LEAD = np.where(_BITS > 0, 1 << np.maximum(_BITS - 1, 0), 0)
_TAIL = 0.5 ** _FREE


class _Shares:
    """Adaptive frequencies of ``symbols`` symbols in ``contexts`` contexts for ``n`` blocks.

    They sum up to ``2**bits``. Counts are gathered for some steps before the shares follow
    them. Rows hold the bounds of the symbols, columns the contexts of all blocks.
    """

    def __init__(self, n: int, contexts: int, symbols: int, bits: int, every: int):
        self.width, self.symbols, self.bits, self.every = n * contexts, symbols, bits, every
        self.counts, self.new, self.steps = np.ones((symbols, self.width), np.float32), [], 0
        bounds = np.zeros((symbols + 1, self.width), np.int16)
        self.flat, self.upper, self.place = bounds.ravel(), bounds[1:], np.arange(1, symbols + 1, dtype=np.int16)[:, None]
        self._follow()

    def _follow(self) -> None:
        sums = np.cumsum(self.counts, 0)
        sums *= ((1 << self.bits) - self.symbols) / sums[-1] * np.float32(0.9999)
        self.upper[:] = sums
        self.upper += self.place
        self.upper[-1] = 1 << self.bits
        if self.symbols == self.bits == 8:  # the bounds of a context, less one, are the bytes of one number
            self.packed = np.ascontiguousarray((self.upper - 1).astype(np.uint8).T).view(np.int64).ravel()

    def find(self, value: np.ndarray) -> np.ndarray:
        """Symbols whose shares hold the values, if there is one context."""
        value = np.minimum(value, (1 << self.bits) - 1).astype(np.int16)
        return np.add.reduce((self.upper <= value).view(np.uint8), 0, np.uint8).astype(np.int64)

    def find_packed(self, value: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The same for eight symbols with shares of 8 bits, in any of the contexts."""
        value = np.minimum(value, 255).astype(np.int64) * 0x0101010101010101
        below = _take(self.packed, columns).view(np.uint8) < value.view(np.uint8)
        return np.bitwise_count(below.view(np.uint64)).astype(np.int64)

    def share(self, symbol: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the symbols' shares, which are counted; of one step or a group of them."""
        at = symbol * self.width + columns
        self.new.append(at.ravel())
        self.steps += at.size // len(at.T)
        start = _take(self.flat, at)
        size = _take(self.flat, at + self.width) - start
        if self.steps == self.every:
            found = np.bincount(np.concatenate(self.new), minlength=self.counts.size).reshape(self.counts.shape)
            self.counts *= np.float32(0.8)
            self.counts += found.astype(np.float32)
            self.counts += np.float32(0.02)
            self.new, self.steps = [], 0
            self._follow()
        return start.astype(float), size.astype(float)


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Values at valid positions; clipping them is faster than checking them."""
    return values.take(at, mode="clip")


class _Encoder:
    """Ranges of ``n`` blocks, cut three times an id and then widened by whole words.

    A word may hold a carry for the word before it, settled at the end.
    """

    def __init__(self, n: int, steps: int):
        self.low, self.range = np.zeros(n), np.full(n, 2.0 ** 48)
        # Rows of a whole number of pages would share few lines of the processor's cache.
        self.words = np.zeros((n, 2 * steps + 16), np.int32)
        self.flat, self.first = self.words.ravel(), np.arange(n) * self.words.shape[1]
        self.at = self.first.copy()

    def cut(self, share, start: np.ndarray, size: np.ndarray | float = 1.0) -> None:
        """Keep ``size`` shares of each range, from ``start`` on."""
        step = np.floor(self.range * share)
        self.low += step * start
        self.range = step * size

    def _put(self, moved: np.ndarray | int) -> np.ndarray:
        """Write the next word of each block; it stays if the block has ``moved`` on, else the next one replaces it."""
        word = np.floor(self.low * (1 / _LOW))
        self.flat[self.at] = word.astype(np.int32)
        self.at += moved
        return word

    def widen(self) -> None:
        small = self.range < _LOW
        more = small * (_WORD - 1) + 1
        self.low = (self.low - self._put(small) * (small * _LOW)) * more
        self.range *= more
        while len(some := np.flatnonzero(self.range < _LOW)):  # few
            word = np.floor(self.low[some] * (1 / _LOW))
            self.flat[self.at[some]] = word
            self.at[some] += 1
            self.low[some] = (self.low[some] - word * _LOW) * _WORD
            self.range[some] *= _WORD

    def finish(self) -> list[bytes]:
        for _ in range(3):
            self.low = (self.low - self._put(1) * _LOW) * _WORD
        sizes = self.at - self.first
        words = self.words[:, :sizes.max()]
        while (carry := words[:, 1:] >> 16).any():
            words[:, 1:] &= 0xFFFF
            words[:, :-1] += carry
        words = words.astype("<u2")
        return [row[:n].tobytes() for row, n in zip(words, sizes.tolist(), strict=True)]


class _Decoder:
    def __init__(self, blocks: list[bytes]):
        self.words = np.frombuffer(b"".join(b + b"\0\0" for b in blocks), "<u2")
        sizes = np.array([len(b) // 2 + 1 for b in blocks])
        self.at = np.cumsum(sizes) - sizes
        self.range, self.low = np.full(len(blocks), 2.0 ** 48), np.zeros(len(blocks))
        for _ in range(3):
            self.low = self.low * _WORD + _take(self.words, self.at)
            self.at += 1

    def value(self, share) -> np.ndarray:
        """In which share of each range the code lies."""
        self.step = np.floor(self.range * share)
        return np.floor(self.low / self.step)

    def cut(self, start: np.ndarray, size: np.ndarray | float = 1.0) -> None:
        """Keep ``size`` of the shares that ``value`` has made, from ``start`` on."""
        self.low -= self.step * start
        self.range = self.step * size

    def widen(self) -> None:
        # A damaged block may run on into the next one; its checksum tells.
        small = self.range < _LOW
        more = small * (_WORD - 1) + 1
        self.low = self.low * more + _take(self.words, self.at) * small
        self.at += small
        self.range *= more
        while len(some := np.flatnonzero(self.range < _LOW)):  # few
            self.low[some] = self.low[some] * _WORD + _take(self.words, self.at[some])
            self.at[some] += 1
            self.range[some] *= _WORD


class _Model:
    """What both ways of coding ``n`` blocks know at each step."""

    def __init__(self, n: int):
        self.rows = np.arange(n)
        self.mix, self.lower = _Shares(n, 1, 19, _MIX, _GROUP), _Shares(n, 17, 1 << _NEXT, _HEAD, 8 * _GROUP)
        self.first, self.second = np.zeros((2, n * _SLOTS), np.uint16)

    def slots(self, last: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the memories of order 1 and 2 keep what followed."""
        own = self.rows * _SLOTS
        return own + (last & _SLOTS - 1), own + ((last * 5 ^ older * 3 ^ last >> 7) & _SLOTS - 1)

    def columns(self, kind: np.ndarray) -> np.ndarray:
        return _take(_BITS, kind) * len(self.rows) + self.rows


def _encode(coder: _Encoder, table: np.ndarray) -> None:
    """Code the ids of ``table`` (step, block). Only the memories and the ranges go step by step."""
    model, past = _Model(table.shape[1]), np.zeros((2, table.shape[1]), np.int64)
    for t in range(0, len(table), _GROUP):
        some = table[t:t + _GROUP]
        past = np.concatenate([past[-2:], some])
        ids, (slot, deeper) = past[2:], model.slots(past[1:-1], past[:-2])
        one, two = np.empty((2, *some.shape), np.uint16)
        for k, row in enumerate(some):
            one[k], two[k] = _take(model.first, slot[k]), _take(model.second, deeper[k])
            model.first[slot[k]] = model.second[deeper[k]] = row
        kind = np.where(some == two, 0, np.where(some == one, 1, _take(_SIZE, ids) + 2))
        free = _take(_FREE, kind)
        mixed = model.mix.share(kind, model.rows)
        heads = model.lower.share(ids >> free & _take(_MASK, kind), model.columns(kind))
        tails, shares = (ids & (1 << free) - 1).astype(float), _take(_TAIL, kind)
        for k in range(len(some)):
            coder.cut(0.5 ** _MIX, mixed[0][k], mixed[1][k])
            coder.cut(0.5 ** _HEAD, heads[0][k], heads[1][k])
            coder.cut(shares[k], tails[k])
            coder.widen()


def _decode(coder: _Decoder, table: np.ndarray) -> None:
    """Fill ``table`` (step, block) with the ids."""
    model = _Model(table.shape[1])
    last = older = np.zeros(table.shape[1], np.int64)
    for t in range(len(table)):
        slot, deeper = model.slots(last, older)
        kind = model.mix.find(coder.value(0.5 ** _MIX))
        coder.cut(*model.mix.share(kind, model.rows))
        columns, free = model.columns(kind), _take(_FREE, kind)
        head = model.lower.find_packed(coder.value(0.5 ** _HEAD), columns)
        coder.cut(*model.lower.share(head, columns))
        tail = np.minimum(coder.value(_take(_TAIL, kind)), (1 << free) - 1)
        coder.cut(tail)
        coder.widen()
        known = np.where(kind == 0, _take(model.second, deeper), _take(model.first, slot))
        table[t] = np.where(kind > 1, _take(_LEAD, kind) + (head << free) + tail.astype(np.int64), known)
        model.first[slot] = model.second[deeper] = table[t]
        last, older = table[t].astype(np.int64), last


def encode_blocks(ids: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Blocks of 16-bit ids as (number of ids, CRC-32 of the ids, code)."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return []
    table = np.zeros((n, BLOCK), np.uint16)
    table.ravel()[:len(ids)] = ids
    steps = min(len(ids), BLOCK)
    coder = _Encoder(n, steps)
    _encode(coder, np.ascontiguousarray(table.T[:steps]))
    sizes = [BLOCK] * (n - 1) + [len(ids) - BLOCK * (n - 1)]
    return [(k, zlib.crc32(row[:k].astype("<u4").tobytes()), code) for k, row, code in zip(sizes, table, coder.finish(), strict=True)]


def decode_blocks(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of blocks, in order. Raises ValueError if a block's checksum differs."""
    if not blocks:
        return np.zeros(0, np.uint16)
    table = np.zeros((max(n for n, _, _ in blocks), len(blocks)), np.uint16)
    with np.errstate(over="ignore", invalid="ignore"):  # damaged blocks
        _decode(_Decoder([code for _, _, code in blocks]), table)
    found = [row[:n] for row, (n, _, _) in zip(np.ascontiguousarray(table.T), blocks, strict=True)]
    for i, (ids, (_, check, _)) in enumerate(zip(found, blocks, strict=True)):
        if zlib.crc32(ids.astype("<u4").tobytes()) != check:
            raise ValueError(f"block {i} of {len(blocks)} is damaged")
    return np.concatenate(found)
