"""Personal data in texts: fixed patterns plus a trained character tagger.

The patterns find e-mail and IP addresses, card and phone numbers in their usual form.
The tagger is trained on windows that the patterns label anywhere in the corpus, with phone
numbers also stripped of their country code, and finds further spans of the same kinds. Every
such span holds a digit or an ``@``, so windows are laid around those characters; each
window decides the cell in its middle, and the cells together are read as one text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_documents, saved
from tallyspark.llm.tagger import Tagger
from tallyspark.llm.words import mixed_bits, slices

KINDS = ("email", "ip", "card", "phone")
#: Most windows that train the tagger: of each kind of personal data, and without any.
LABELLED, PLAIN = 1000, 4000
STEPS = 300
CELL, MARGIN = 32, 16
#: Least mean probability of the labels of a span that only the tagger finds.
LEAST_SURE = 0.9
#: Symbols: these characters by themselves, then classes of others.
_SIGNS = " \n@.-+()_%/:,\"'=#$*"
_SYMBOLS = len(_SIGNS) + 4
_DIGIT = len(_SIGNS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_COUNTRY = re.compile(r"\+[0-9]{1,3} (?=\([0-9]{3}\) [0-9]{3}-[0-9]{4})")
_NATIONAL = re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}")


def _symbol_table() -> np.ndarray:
    table = np.full(128, _DIGIT + 3, np.int8)
    for code in range(128):
        c = chr(code)
        if c in _SIGNS:
            table[code] = _SIGNS.index(c)
        elif c.isdigit():
            table[code] = _DIGIT
        elif c.isalpha():
            table[code] = _DIGIT + 1 + c.isupper()
    return table


_TABLE = _symbol_table()


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, kind, end), sorted."""
    found, done = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            found.append((start, 0, done))
    for match in _IP.finditer(text):
        if all(len(part) <= 3 or len(part.lstrip("0")) <= 3 for part in match.groups()) and \
                all(int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols, a margin of line breaks around each, and where each begins."""
    gap = "\n" * (CELL + 2 * MARGIN)
    codes = np.frombuffer((gap + "".join(t + gap for t in texts)).encode("utf-32-le"), np.uint32)
    starts = len(gap) + np.cumsum([0, *(len(t) + len(gap) for t in texts[:-1])])
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], np.int8(_DIGIT + 1)), starts


def _cells(symbols: np.ndarray) -> np.ndarray:
    """Starts of the cells that may hold part of a span."""
    n = len(symbols) // CELL
    cut = symbols[:n * CELL].reshape(n, CELL)
    signs = (cut == _SIGNS.index("@")).any(1)
    near = signs.copy()  # an address may reach into the cells beside its sign
    near[1:] |= signs[:-1]
    near[:-1] |= signs[1:]
    near |= (cut == _DIGIT).any(1)
    return np.flatnonzero(near[1:-1]) * CELL + CELL


def _windows(values: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, CELL + 2 * MARGIN)[cells - MARGIN]


def _least(kinds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the smallest distinct keys of each kind, as many as may train the tagger."""
    chosen = []
    for kind in range(len(KINDS) + 1):
        own = np.flatnonzero(kinds == kind)
        _, first = np.unique(keys[own], return_index=True)
        chosen.append(own[first[:LABELLED if kind else PLAIN]])
    return np.concatenate(chosen)


def training_windows(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their labels: a bounded sample of each kind from all documents.

    Every text is searched, so that personal data teaches the tagger however rare it is.
    Windows are chosen by a hash of their content; each task keeps only those that may
    be among the chosen.
    """
    def label(batches):
        held = None
        for batch in slices(batches):
            whole = [t or "" for t in batch.column("text").to_pylist()]
            # Numbers that lose their country code here are phone numbers still.
            texts = whole + [_COUNTRY.sub("", t) for t in whole if _COUNTRY.search(t)]
            symbols, starts = _symbols(texts)
            labels = np.zeros(len(symbols), np.int8)
            for text, at in zip(texts, starts.tolist(), strict=True):
                for match in _NATIONAL.finditer(text):
                    labels[at + match.start():at + match.end()] = KINDS.index("phone") + 1
                for start, kind, end in pattern_spans(text):
                    labels[at + start:at + end] = kind + 1
            cells = _cells(symbols)
            both = np.concatenate([_windows(symbols, cells), _windows(labels, cells)], 1)
            keys = np.zeros(len(both), np.uint64)
            for part in both.view(np.uint64).T:
                keys = mixed_bits(keys ^ part)
            found = both[:, both.shape[1] // 2:].max(1), keys, both
            held = found if held is None else tuple(map(np.concatenate, zip(held, found, strict=True)))
            least = _least(*held[:2])
            held = tuple(x[least] for x in held)
        if held is not None:
            kinds, keys, both = held
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array([r.tobytes() for r in both], pa.binary())],
                names=["kind", "key", "both"])

    found = saved(docs.sparkSession, docs.select("text").mapInArrow(label, "kind int, key long, both binary"), "windows")
    # As unsigned numbers, the way the tasks order them.
    order = Window.partitionBy("kind").orderBy(F.col("key") < 0, "key")
    chosen = found.dropDuplicates(["kind", "key"]).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= F.when(F.col("kind") > 0, LABELLED).otherwise(PLAIN))
    rows = chosen.orderBy("kind", "place").select("both").toArrow().column(0).to_pylist()
    both = np.frombuffer(b"".join(rows), np.int8).reshape(len(rows), 2, CELL + 2 * MARGIN).astype(np.int64)
    return both[:, 0], both[:, 1]


def train_tagger(docs: DataFrame) -> Tagger | None:
    """Train on windows from all documents, or return None if no span is labelled in any."""
    x, y = training_windows(docs)
    labelled, plain = np.flatnonzero(y.any(1)), np.flatnonzero(~y.any(1))
    if not len(labelled):
        return None
    # Few labelled windows are repeated, or training would hardly meet them.
    rows = np.concatenate([plain, np.resize(labelled, max(len(labelled), len(plain) // 2))])
    tagger = Tagger(_SYMBOLS, len(KINDS) + 1)
    tagger.train(x[rows], y[rows], STEPS)
    return tagger


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged piece is a whole address or number, not a part of one."""
    digits = sum(c in "0123456789" for c in text)
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", text))
    if kind == 1:
        return text.count(".") == 3 and 4 <= digits <= 12
    return 13 <= digits <= 19 if kind == 2 else 10 <= digits <= 15 and len(text) > digits


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Spans that the tagger finds in each text, as (start, kind, end)."""
    symbols, starts = _symbols(texts)
    cells, labels, sure = _cells(symbols), np.zeros(len(symbols), np.int8), np.zeros(len(symbols), np.float32)
    for at in range(0, len(cells), 2048):
        some = cells[at:at + 2048]
        path, certainty = tagger.decode(_windows(symbols, some).astype(np.int64))
        places = some[:, None] + np.arange(CELL)
        labels[places], sure[places] = path[:, MARGIN:-MARGIN], certainty[:, MARGIN:-MARGIN]
    edges = np.flatnonzero(np.diff(labels)) + 1
    found = [[] for _ in texts]
    for start, end in zip(edges, np.append(edges, len(labels))[1:], strict=True):
        if labels[start] and sure[start:end].mean() >= LEAST_SURE:
            i = int(np.searchsorted(starts, start, "right")) - 1
            if i < 0 or start - starts[i] >= len(texts[i]):  # in the gap between texts
                continue
            own = texts[i][max(0, start - starts[i]):end - starts[i]]
            begin = int(max(0, start - starts[i])) + len(own) - len(own.lstrip())
            own, kind = own.lstrip().rstrip(" \n,.;:"), int(labels[start]) - 1
            if ")" in own and "(" not in own and texts[i][begin - 1:begin] == "(":
                begin, own = begin - 1, "(" + own
            after = texts[i][begin + len(own):begin + len(own) + 1]
            whole = not (after.isalnum() or begin and texts[i][begin - 1].isalnum())
            if whole and _plausible(kind, own):
                found[i].append((begin, kind, begin + len(own)))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def private_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256``, counts and digest of the fixed patterns' spans; ``spans``, all spans
    as ``kind:start:end`` in code points, end exclusive. What the tagger finds is added
    where it touches no fixed span. A NULL or empty text has no spans.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger(docs.select("doc_id", "text")))

    def find(batches):
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            fixed = [pattern_spans(t) for t in texts]
            more = tagged_spans(texts, tagger.value) if tagger.value and texts else [[] for _ in texts]
            every = [sorted(base + [x for x in new if all(x[2] <= s or e <= x[0] for s, _, e in base)])
                     for base, new in zip(fixed, more, strict=True)]
            counts = [pa.array([sum(k == kind for _, k, _ in base) for base in fixed], pa.int64()) for kind in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(_joined(base).encode()).hexdigest() for base in fixed], pa.string()),
                 pa.array([_joined(x) for x in every], pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    return private_spans(read_documents(spark, tables_dir))
