"""Keyed tables published in versions that hold only the rows that changed.

Rows are dealt into buckets by a hash of their key. A version writes its changed rows into
their buckets and a list of the files that make up each bucket now, so publishing costs
time in proportion to the change. Among the files of a bucket the latest row of a key
counts. A bucket of many files is merged into one when it changes. Each of these files is a
folder, in which a large bucket has several parts, so no task writes more than a share of it.

Nothing is overwritten or deleted: a reader keeps the version it began with, and a version
that was interrupted before its list was complete is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from tallyspark.sources.sinks import children, complete_versions, local_table, version_path, write_snapshot

#: Rows of a bucket when the table is made, and the most buckets a table gets.
BUCKET_ROWS, MOST_BUCKETS = 2_000_000, 4096
#: A bucket of more files is merged.
MOST_FILES = 8
_LIST = "bucket int, buckets int, path string"


class KeyedTable:
    """The table below ``root`` with the columns of ``schema`` and a key of ``keys``, in which NULLs are equal."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)
        self.stored = T.StructType([*schema.fields, T.StructField("_version", T.LongType())])

    def versions(self) -> list[int]:
        """Whole versions, ascending."""
        return complete_versions(self.spark, f"{self.root}/lists")

    def files(self, version: int | None) -> list:
        """The files of a version, one row each; a few for each bucket."""
        if version is None:
            return []
        return self.spark.read.schema(_LIST).parquet(version_path(self.spark, f"{self.root}/lists", version)).collect()

    def _rows(self, files: list) -> DataFrame:
        """Latest rows of some files, with the version that wrote them."""
        if not files:
            return self.spark.createDataFrame([], self.stored)
        rows = self.spark.read.schema(self.stored).parquet(*(path for _, _, path in files))
        if len({bucket for bucket, _, _ in files}) == len(files):
            return rows
        last = F.max("_version").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_last", last).where("_version = _last").drop("_last")

    def read(self, version: int | None) -> DataFrame:
        """All rows as of a version; none before the first."""
        return self._rows(self.files(version)).drop("_version")

    def read_keys(self, version: int | None, keys: DataFrame) -> DataFrame:
        """Rows of the given keys as of a version; only their buckets are read."""
        files = self.files(version)
        if files:
            hit = self._buckets_of(keys, files[0]["buckets"])
            files = [f for f in files if f["bucket"] in hit]
        rows, keys = self._rows(files).drop("_version"), keys.select(*self.keys).distinct()
        return rows.join(keys, [rows[k].eqNullSafe(keys[k]) for k in self.keys], "left_semi")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame, buckets: int) -> set[int]:
        if buckets == 1:
            return {0}
        return {r["b"] for r in rows.select(self._bucket(buckets).alias("b")).distinct().collect()}

    def _paths(self, place: str) -> dict[int, str]:
        return {int(name.split("=")[1]): f"{place}/{name}" for name in children(self.spark, place, "_bucket=")}

    def publish(self, changes: DataFrame, version: int, base: int | None, rows: int | None = None) -> None:
        """Publish ``version``: the rows of version ``base``, with ``changes`` in place of the rows of their keys.

        A version that is already whole stays as it is. ``rows`` tells how many rows the first
        version has, about, which are counted otherwise.
        """
        if version in self.versions():
            return
        files, changes = self.files(base), changes.select(*self.schema.names)
        if files:
            buckets = files[0]["buckets"]
        else:
            buckets = min(MOST_BUCKETS, max(1, -(-(changes.count() if rows is None else rows) // BUCKET_ROWS)))

        def write(rows: DataFrame) -> dict[int, str]:
            place = f"{self.root}/rows/{version}-{uuid.uuid4().hex}"
            # Rebalancing keeps a bucket together, but deals a large one out to several tasks.
            rows.withColumn("_bucket", self._bucket(buckets)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(place)
            return self._paths(place)

        new = [(b, buckets, path) for b, path in write(changes.withColumn("_version", F.lit(version).cast("long"))).items()]
        files = [(f["bucket"], buckets, f["path"]) for f in files] + new
        crowded = {b for b, _, _ in new if sum(f[0] == b for f in files) > MOST_FILES}
        if crowded:
            merged = write(self._rows([f for f in files if f[0] in crowded]))
            files = [f for f in files if f[0] not in crowded] + [(b, buckets, path) for b, path in merged.items()]
        write_snapshot(local_table(self.spark, files, _LIST), f"{self.root}/lists", version)
