"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators rely on.

    AQE stays on so joins re-plan at run time (skew splitting, broadcast of
    sides that turn out small) and shuffle partitions coalesce.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Stream state (account pairs, per-account month sets, per-task
               # capture summaries) grows with the data: keep it in RocksDB on
               # local disk instead of the executor heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and snapshots live below it, so a
    lost executor never takes state with it. Raises when the setting is absent:
    a machine-local fallback would not survive on a cluster.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tallyspark/{kind}/{uuid.uuid4().hex}"
