"""Language identification with bit-sliced Bloom filters of n-grams.

One array of language bit masks serves all languages: an n-gram sets its languages' bit
at three positions, and the masks at those positions, combined with AND, name all
languages that hold the n-gram. A text is judged by how many of its n-grams each
language holds, less the hits that a filter as full as that language's gives by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.corpus import free_name, read_documents
from tallyspark.llm.words import mixed_bits, slices

#: Labelled documents to learn from, about so many a language, chosen by a hash of the id.
SAMPLE = 1000
#: Bytes of an n-gram of the lower-cased text.
GRAM = 4
SLOTS = 1 << 20
#: An n-gram belongs to a language if it is seen there so often, and at no less than
#: this share of its rate in the language where it is most frequent.
LEAST_SEEN, LEAST_SHARE = 3, 0.05
UNKNOWN = "und"
#: Texts scoring below this aren't taken for any known language.
LEAST_SCORE = 0.2
_SEEDS = np.array([0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x3C6EF372FE94F82B], np.uint64)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts, padded with spaces, and where each text's begin."""
    low = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    data = np.frombuffer(("  " + "  ".join(low.to_pylist()) + "    ").encode(), np.uint8).astype(np.uint64)
    grams = np.zeros(len(data) - GRAM, np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(8) | data[i:i + len(grams)]
    sizes = pc.binary_length(low).to_numpy(zero_copy_only=False) + 2
    return grams, np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def _slots(grams: np.ndarray, seed: np.uint64) -> np.ndarray:
    return (mixed_bits(grams + seed) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LanguageFilter:
    """Rows of masks by slot; bit ``i`` of row ``k`` stands for ``languages[64 * k + i]``."""

    languages: list[str]
    masks: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the share of n-grams it explains."""
        grams, starts = _grams(texts)
        held = np.bitwise_and.reduce([self.masks[:, _slots(grams, seed)] for seed in _SEEDS])
        counts = np.diff(np.append(starts, len(grams)))
        shares = np.empty((len(self.languages), len(texts)))
        for i in range(len(self.languages)):
            row, bit = i // 64, np.uint64(1) << np.uint64(i % 64)
            chance = np.mean((self.masks[row] & bit) != 0) ** len(_SEEDS)
            hits = np.add.reduceat(((held[row] & bit) != 0).astype(np.int64), starts)
            shares[i] = (hits / counts - chance) / max(1 - chance, 1e-9)
        best = shares.argmax(0)
        letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        score = np.where(letters, np.clip(shares[best, np.arange(len(texts))], 0, 1), 0.0)
        return [self.languages[b] if known else UNKNOWN for b, known in zip(best, letters, strict=True)], score


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of about ``sample`` rows a language.

    Rows without text or language teach nothing. The n-grams of so many documents are
    few enough for the driver, which fills the filter.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([UNKNOWN], np.zeros((1, SLOTS), np.uint64))
    keep = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < keep[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in slices(batches):
            for lang in pc.unique(batch.column("lang")):
                grams, _ = _grams(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(found), pa.string()),
                                                  pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))],
                                                 names=["lang", "gram", "n"])

    seen = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    seen = seen.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN).toPandas()
    rate = seen["n"] / seen.groupby("lang")["n"].transform("sum")
    own = seen[rate >= LEAST_SHARE * rate.groupby(seen["gram"]).transform("max")]
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    place = own["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    for seed in _SEEDS:
        np.bitwise_or.at(masks, (place // 64, _slots(own["gram"].to_numpy(np.int64).astype(np.uint64), seed)), np.uint64(1) << (place % 64).astype(np.uint64))
    return LanguageFilter(languages, masks)


def with_language(docs: DataFrame, filter_: LanguageFilter, name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``, or other names, judged by the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0. Columns of these names
    are replaced.
    """
    kept = docs.drop(name, score_name)
    shared = docs.sparkSession.sparkContext.broadcast(filter_)

    def judge(batches):
        for batch in slices(batches):
            langs, score = shared.value.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                                             names=[*batch.schema.names, name, score_name])

    schema = kept.withColumns({name: F.lit(None).cast("string"), score_name: F.lit(None).cast("double")}).schema
    return kept.mapInArrow(judge, schema)


def known_languages(docs: DataFrame) -> DataFrame:
    """Documents in a language that the corpus's own labels teach; the others go, NULL texts too.

    A missing ``lang`` is filled in with the prediction; all other columns stay as they are.
    """
    name, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    judged = with_language(docs, learn_languages(docs), name, score).where((F.col(name) != UNKNOWN) & (F.col(score) >= LEAST_SCORE))
    return judged.withColumn("lang", F.coalesce("lang", name)).select(docs.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that are only predicted, never learned from: a quarter, by their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every text of the ``documents`` table."""
    docs = read_documents(spark, tables_dir)
    learned = learn_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), learned).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
