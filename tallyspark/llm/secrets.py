"""Secret scans: fixed patterns plus sliding-window entropy, in DataFrame functions only.

Fixed patterns find assigned credentials, access keys and long hexadecimal strings.
Further candidates are long runs of token characters. A window slides over each run; its
Shannon entropy follows the counts of the character that enters and the one that leaves,
without counting the others anew. A run is reported if
some window reaches the threshold of the run's character class, unless the allow-list
knows it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import free_name, read_documents

#: Kinds in output order. The assigned value is group 2.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
ASSIGNED_CHARS = 6
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
#: Windows of a long run that are looked at together.
CHUNK = 500
#: Bits per character that a window must reach, by the characters of the whole run; the
#: first class that fits counts. Of random strings as long as one window, 2 in 100 stay
#: below the level of hexadecimal digits, of base32 and of letters of one case with digits.
#: Mixed case and separators are common in names and paths too, so their level is
#: stricter: 1 in 10 stays below it.
CLASSES = {
    r"^[0-9a-fA-F-]+$": 2.95,
    r"^([A-Z2-7]+|[a-z2-7]+)$": 3.38,
    r"^([A-Z0-9]+|[a-z0-9]+)$": 3.44,
    r"^[A-Za-z0-9+/_-]+$": 3.85,
}
#: Runs that are no secret: words, numbers, UUIDs, dated or numbered names, samples.
ALLOWED = (
    r"^[^0-9]+$",
    r"^[^A-Za-z]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z]+([/_-][A-Za-z]+)*[/_-]?[0-9]{1,8}$",
    r"(?i)example|sample|placeholder",
)
#: Marks the ends of matches. Texts that hold it get another control character instead,
#: which no pattern tells apart and which leaves every position as it is.
_MARK, _OTHER = "\u0001", "\u0002"
KINDS = (*PATTERNS, "entropy")


def _matches(text: Column, pattern: str, keep, rank: int) -> Column:
    """Matches of a pattern as (start, rank, end), in code points, where ``keep`` holds."""
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")
    parts = F.split(marked, _MARK)
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state, part):
        end = state["at"] + F.char_length(part)
        found = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"] & keep(part), F.concat(state["found"], F.array(found)))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))
    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(none)


def _chunk_entropy(run: Column, window: int) -> Column:
    """``window_entropy`` of a short run."""
    # What the entropy sum of c * log2(c) gains when a count rises to 1, 2 and so on.
    weight = [c * math.log2(c) if c else 0.0 for c in range(window + 2)]
    gain = F.array(*(F.lit(more - less) for less, more in zip(weight, weight[1:], strict=False)))

    def step(state, i):
        held = F.substring(run, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        count = lambda char: F.char_length(held) - F.char_length(F.replace(held, char, F.lit("")))
        entered, left = F.substring(run, i, F.lit(1)), F.substring(run, i - window, F.lit(1))
        total = state["total"] + F.get(gain, count(entered))
        fewer = count(left) + F.when(entered == left, 1).otherwise(0)
        total = F.when(i > window, total - F.get(gain, fewer - 1)).otherwise(total)
        entropy = F.when(i >= window, math.log2(window) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(run)), start, step, lambda s: s["best"])


def _chunks(run: Column, window: int) -> Column:
    """A run in chunks that overlap by a window, so that the cost grows with its length."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(run) - window + 1, F.lit(1)), F.lit(CHUNK))
    return F.transform(starts, lambda at: F.substring(run, at, F.lit(CHUNK + window - 1)))


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of an ASCII run.

    A step costs the same for any alphabet: the counts of the characters that enter and
    leave come from the window itself. Runs shorter than the window never fill one and
    give 0.
    """
    return F.array_max(F.transform(_chunks(run, window), lambda chunk: _chunk_entropy(chunk, window)))


def _random_looking(run: Column, allowed: Sequence[str]) -> Column:
    known = F.lit(False)
    for pattern in allowed:
        known = known | run.rlike(pattern)
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES.items()):
        least = F.when(run.rlike(pattern), bits).otherwise(least)
    # The level is found once a run, and the first chunk that reaches it decides.
    reached = F.transform(F.array(least), lambda level: F.exists(
        _chunks(run, WINDOW), lambda chunk: _chunk_entropy(chunk, WINDOW) >= level))
    return F.when(known | (F.char_length(run) < WINDOW), False).otherwise(reached[0])


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> tuple[Column, Column]:
    """Spans of the fixed patterns, and all spans, each sorted by start and kind.

    A span is a struct (start, rank, end): code points, end exclusive, and the kind's
    place in ``KINDS``. High-entropy runs that touch a fixed span add nothing.
    """
    text = F.coalesce(text, F.lit(""))
    keep = {"assign": lambda part: F.char_length(F.regexp_extract(part, PATTERNS["assign"], 2)) >= ASSIGNED_CHARS}
    always = lambda part: F.lit(True)
    fixed = F.array_sort(F.concat(*(_matches(text, pattern, keep.get(kind, always), rank)
                                    for rank, (kind, pattern) in enumerate(PATTERNS.items()))))
    more = _matches(text, CANDIDATE, lambda part: _random_looking(part, allowed), len(PATTERNS))
    return fixed, more


def with_secret_spans(docs: DataFrame, allowed: Sequence[str] = ALLOWED, fixed_name: str = "fixed_spans",
                      spans_name: str = "secret_spans") -> DataFrame:
    """``docs`` with columns ``fixed_spans`` and ``secret_spans`` (all spans), or other names for them.

    Columns of these names are replaced. A NULL or empty text has no spans.
    """
    fixed, more = secret_spans(F.col("text"), allowed)
    found = docs.withColumns({fixed_name: fixed, spans_name: more})
    new = F.filter(spans_name, lambda x: ~F.exists(
        fixed_name, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return found.withColumn(spans_name, F.array_sort(F.concat(fixed_name, new)))


def redacted(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; all rows and other columns stay as they are.

    ``n_chars``, where present, follows the new text. A NULL text stays NULL.
    """
    def step(state, span):
        text = F.col("text")
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.when(span["end"] <= state["at"], state).otherwise(F.struct(
            span["end"].alias("at"),
            F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark)))
            .alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text")))
    spans = free_name(docs, "secret_spans")
    found = with_secret_spans(docs, fixed_name=free_name(docs, "fixed_spans"), spans_name=spans)
    clean = found.withColumn("text", F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts and digest of the fixed kinds, all spans."""
    docs = with_secret_spans(read_documents(spark, tables_dir).select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("fixed_spans", lambda s: s["rank"] == rank)).cast("long")
    return docs.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
                       F.sha2(span_text("fixed_spans"), 256).alias("base_sha256"), span_text("secret_spans").alias("spans"))
