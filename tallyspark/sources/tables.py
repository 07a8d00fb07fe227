"""Readers of the input tables, each checked against its fixed layout.

Tables are addressed by a folder that holds ``<name>.parquet``; the reader
declares the schema, so no inference pass runs, and Catalyst pushes filters and
column pruning down into the Parquet scan.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyspark import schemas
from tallyspark.sources.stores import resolved_uri


class LayoutError(ValueError):
    """An input table does not have the columns and types a job expects."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_checked(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` and fail unless its layout equals ``schema``."""
    df = spark.read.parquet(path)
    if not schemas.same_layout(df.schema, schema):
        raise LayoutError(
            f"{path}: expected {schema.simpleString()}, found {df.schema.simpleString()}")
    return df


def files_of_other_layout(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files at ``path`` that don't have the columns of ``schema``: ``path`` and ``found``.

    Spark takes the layout of a table from one of its files and fills columns that others
    lack with NULLs, so each file's footer is read here, on the executors.
    """
    place, root = resolved_uri(spark, path), resolved_uri(spark, path, follow=False)

    def look(batches):
        store, base = FileSystem.from_uri(place)
        for batch in batches:
            wrong = []
            for name in batch.column("path").to_pylist():
                with store.open_input_file(base + name[len(root):]) as file:
                    columns = pq.read_schema(file)
                try:
                    same = schemas.same_layout(from_arrow_schema(columns, prefer_timestamp_ntz=True), schema)
                except TypeError:  # a type that Spark doesn't know
                    same = False
                if not same:
                    wrong.append((name, ", ".join(f"{c.name} {c.type}" for c in columns)))
            names, found = zip(*wrong, strict=True) if wrong else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.string())], names=["path", "found"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    return files.mapInArrow(look, "path string, found string")


def check_every_file(spark: SparkSession, path: str, schema) -> None:
    """Fail unless every Parquet file at ``path`` has the layout of ``schema``."""
    wrong = files_of_other_layout(spark, path, schema).first()
    if wrong is not None:
        raise LayoutError(f"{wrong['path']}: expected {schema.simpleString()}, found {wrong['found']}")


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checked(spark, table_path(tables_dir, "payments"), schemas.PAYMENTS)


def read_payment_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checked(spark, table_path(tables_dir, "payment_exports"), schemas.PAYMENT_EXPORTS)


def read_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checked(spark, table_path(tables_dir, "return_sheet_rows"), schemas.SHEET_ROWS)


def read_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checked(spark, table_path(tables_dir, "return_attempts"), schemas.ATTEMPTS)


def read_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_checked(spark, table_path(tables_dir, "login_failures"), schemas.LOGIN_FAILURES)
