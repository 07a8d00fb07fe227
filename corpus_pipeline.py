"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import languages, mixing, near, pieces, secrets
from tallyspark.llm.corpus import read_documents, saved


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no known language."""
    return languages.known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redacted(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their shares of the words."""
    return mixing.mixed(docs, (1, 2, 3))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; the result holds ``ids`` beside the documents' columns."""
    return pieces.encoded(docs, pieces.default_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before wrote."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
