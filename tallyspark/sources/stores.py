"""The stores that hold tables and files, as Spark and as other readers name them."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def store_of(spark: SparkSession, path: str):
    """The file system of ``path``, the path as its object, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def resolved_uri(spark: SparkSession, path: str, make: bool = False, follow: bool = True) -> str:
    """An existing ``path`` as a URI of the store that holds it, for readers and writers outside the JVM.

    With ``make``, a missing folder is made. Without ``follow`` it is the whole path as Spark
    writes it, which may lead to another store.
    """
    fs, hpath, _ = store_of(spark, path)
    if make:
        fs.mkdirs(hpath)
    if not follow:
        return fs.makeQualified(hpath).toString()
    return re.sub("^file:/(?!/)", "file:///", fs.resolvePath(hpath).toUri().toString())
