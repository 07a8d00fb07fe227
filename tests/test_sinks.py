import os

from tallyspark.sources import sinks


def test_parts_are_written_once_and_never_deleted(spark, scratch):
    df = spark.range(5)
    first = sinks.write_part(df, scratch, "v=1")
    again = sinks.write_part(spark.range(7), scratch, "v=1")
    assert again == first and spark.read.parquet(first).count() == 5
    # An interrupted attempt (no success marker) is left alone and never read.
    broken = os.path.join(scratch, "v=2", "interrupted")
    os.makedirs(broken)
    assert sinks.complete_versions(spark, scratch) == [1]
    second = sinks.write_snapshot(spark.range(3), scratch, 2)
    assert os.path.isdir(broken) and second != broken
    assert sinks.latest_version(spark, scratch) == 2
    assert sinks.read_latest(spark, scratch).count() == 3
    assert sinks.read_latest(spark, scratch, before=2).count() == 5
    assert sinks.read_parts(spark, scratch, "id long", "v=").count() == 8


def test_command_line_runs_a_job(spark, scratch):
    from tallyspark.__main__ import available_jobs, main
    from tests.conftest import data_root
    assert {"top_percentile_users", "process_returns", "streaming_user_net_amounts"} <= set(available_jobs())
    out = os.path.join(scratch, "counts")
    main(["category_counts", os.path.join(data_root(), "sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() == 4
