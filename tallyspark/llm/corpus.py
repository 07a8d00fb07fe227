"""Reading the corpus, global order, and tables written for reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import fresh_dir

#: Words are runs of anything but ASCII white space, which is how bytes.split() cuts.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def saved(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and a table that is read twice is computed once.
    """
    path = fresh_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one made from it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_key_order(df: DataFrame, key: str, text: str) -> DataFrame:
    """Range-partition and sort, so partition numbers and rows follow ``key``.

    Rows of one key go by a hash of their text, so Spark samples no texts to find the
    partitions' bounds, and a frequent key is split.
    """
    order = [F.col(key), F.xxhash64(text)]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def following_part(parts: DataFrame) -> DataFrame:
    """Pair each part number with the next one present, the last with the first.

    ``parts`` has one row per partition, so a single task sorts a few numbers.
    """
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return parts.select("part", F.coalesce(F.lead("part").over(order), F.first("part").over(whole)).alias("next_part"))
