import random

from pyspark.sql import functions as F, types as T

from tallyspark.sources import keyed
from tallyspark.sources.keyed import KeyedTable

SCHEMA = T.StructType().add("name", "string").add("n", "long").add("value", "string")


def test_versions_equal_a_dictionary(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 10)
    monkeypatch.setattr(keyed, "MOST_FILES", 2)
    draw, table, truth, seen = random.Random(2), KeyedTable(spark, scratch, SCHEMA, ["name", "n"]), {}, {}
    for version in range(5):
        some = {(draw.choice(["a", "b", None]), draw.randrange(20)): f"v{version}" for _ in range(40 if version == 0 else 3)}
        table.publish(spark.createDataFrame([(*k, v) for k, v in some.items()], SCHEMA), version, version - 1 if version else None)
        truth |= some
        seen[version] = dict(truth)
    for version, rows in seen.items():
        assert {(r["name"], r["n"]): r["value"] for r in table.read(version).collect()} == rows
        assert table.read(version).count() == len(rows)
    keys = spark.createDataFrame([(None, 3), ("a", 5), ("z", 1), ("a", 5)], "name string, n bigint")
    found = {(r["name"], r["n"]): r["value"] for r in table.read_keys(4, keys).collect()}
    assert found == {k: v for k, v in truth.items() if k in {(None, 3), ("a", 5)}}
    assert table.read(None).count() == 0


def test_a_change_of_one_row_writes_one_bucket(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 100)
    table = KeyedTable(spark, scratch, SCHEMA, ["name", "n"])
    table.publish(spark.createDataFrame([("a", i, "old") for i in range(1000)], SCHEMA), 0, None)
    before = {f["path"] for f in table.files(0)}
    for version in range(1, keyed.MOST_FILES + 2):
        table.publish(spark.createDataFrame([("a", 7, f"new{version}")], SCHEMA), version, version - 1)
        added = {f["path"] for f in table.files(version)} - {f["path"] for f in table.files(version - 1)}
        assert len(added) == 1 and len(before) == 10
    assert len(table.files(keyed.MOST_FILES)) == 10  # merged once
    assert {r["value"] for r in table.read(version).where("n = 7").collect()} == {f"new{version}"} and table.read(version).count() == 1000


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    table = KeyedTable(spark, scratch, SCHEMA, ["name", "n"])
    rows = spark.range(0, 40_000, 1, 16).selectExpr("'a' name", "id n", "sha2(string(id), 256) value")
    try:
        spark.conf.set(size, "256k")
        table.publish(rows, 0, None)
        table.publish(rows.withColumn("value", F.lower("value")), 1, 0)
    finally:
        spark.conf.set(size, before)
    for file in table.files(1):
        parts = [r["count"] for r in spark.read.parquet(file["path"]).groupBy(F.input_file_name()).count().collect()]
        assert sum(parts) == 40_000 and max(parts) < 10_000
    assert len(table.files(1)) == 2 and table.read(1).count() == 40_000
