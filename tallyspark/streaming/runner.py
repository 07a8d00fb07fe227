"""Running a streaming query to the end of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` as a stream, in arrival (file) order.

    Files count however old they are: by default the source would skip those dated a
    week before the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        # The file source watches folders: watch the parent for this one name.
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _once(sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a sink so the micro-batch is computed once however often the sink reads it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def run_available(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None, cache: bool = True) -> None:
    """Consume everything available now, batch by batch, then stop.

    Progress is kept in ``checkpoint``; a later call resumes after the last
    committed batch. ``cache`` keeps each micro-batch in memory while the
    sink reads it; a sink that writes its batch once and reads the copy
    passes False.
    """
    writer = (stream.writeStream.outputMode(mode).foreachBatch(_once(sink) if cache else sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
