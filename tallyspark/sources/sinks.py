"""Writers of result tables and of versioned table snapshots.

A snapshot folder holds one sub-folder per version (``v=<id>``), and each
version one attempt folder per write; an attempt is complete once its
``_SUCCESS`` marker exists. Writers never delete or overwrite anything:
a replayed batch or rerun finds its complete version and reuses it.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.stores import store_of
from tallyspark.sources.tables import table_path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def local_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows that the driver holds, as a table of one partition without Python workers."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    table = pa.table({name: pa.array(column) for name, column in zip(names, columns, strict=True)})
    return spark.createDataFrame(table, schema).coalesce(1)


def write_results(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Save each result table as ``<target>/<name>.parquet``; return an index.

    The index has one row per table: its name, path and row count as written.
    """
    spark = next(iter(tables.values())).sparkSession
    index = []
    for name, df in tables.items():
        path = table_path(target, name)
        df.write.mode("errorifexists").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "analysis string, path string, rows bigint")


def _complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Attempt sub-folders of ``folder`` whose write finished, in name order."""
    fs, hfolder, jvm = store_of(spark, folder)
    if not fs.exists(hfolder):
        return []
    done = [st.getPath() for st in fs.listStatus(hfolder)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return sorted(p.toString() for p in done)


def children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders right below ``root`` that start with ``prefix``, sorted."""
    fs, hroot, _ = store_of(spark, root)
    if not fs.exists(hroot):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hroot)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def write_part(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as part ``name`` of ``root`` unless a complete copy exists.

    Each write goes to a new attempt folder, ``<root>/<name>/<id>``, and is
    complete once Spark's ``_SUCCESS`` marker is there. Nothing is ever
    deleted or overwritten: a replay finds the complete attempt and returns
    it (its content would be the same), and an interrupted attempt is left
    aside unread.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{name}"
    done = _complete_attempts(spark, folder)
    if done:
        return done[0]
    name_of_attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{folder}/{name_of_attempt}")
    return next(p for p in _complete_attempts(spark, folder) if p.endswith("/" + name_of_attempt))


def part_path(spark: SparkSession, root: str, name: str) -> str | None:
    done = _complete_attempts(spark, f"{root.rstrip('/')}/{name}")
    return done[0] if done else None


def read_parts(spark: SparkSession, root: str, schema, prefix: str = "") -> DataFrame | None:
    """All complete parts below ``root`` (names starting with ``prefix``) as one table."""
    paths = [p for n in children(spark, root, prefix) if (p := part_path(spark, root, n))]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions below ``root`` that have a complete attempt, ascending."""
    names = children(spark, root, "v=")
    return sorted(int(n[2:]) for n in names if part_path(spark, root, n))


def version_path(spark: SparkSession, root: str, version: int) -> str | None:
    return part_path(spark, root, f"v={version}")


def write_snapshot(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the snapshot at ``root``."""
    return write_part(df, root, f"v={version}")


def write_tasks(tasks: DataFrame, root: str, version: int, dry_run: bool = False) -> str | None:
    """Persist a task table as a new snapshot version; a dry run writes nothing."""
    if dry_run:
        return None
    return write_snapshot(tasks, root, version)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in complete_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest complete version (older than ``before`` if given), or None."""
    v = latest_version(spark, root, before)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(spark, root, v))
