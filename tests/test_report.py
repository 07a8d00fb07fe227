from tallyspark.plans import payments as plans
from tests.duckcheck import canon


def test_report_saves_what_each_analysis_gives(spark, sf001):
    index = {r["analysis"]: r for r in plans.payment_analysis_report(spark, sf001).collect()}
    assert len(index) == 15
    for name, entry in index.items():
        saved, alone = spark.read.parquet(entry["path"]), getattr(plans, name)(spark, sf001)
        assert saved.columns == alone.columns and saved.count() == entry["rows"]
        assert canon(map(tuple, saved.collect())) == canon(map(tuple, alone.collect())), name


def test_report_tables_share_their_scans(spark, sf001):
    for name, table in plans.analysis_tables(spark, sf001).items():
        assert not any("payments.parquet" in file for file in table.inputFiles()), name
