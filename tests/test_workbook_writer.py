import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.plans.returns import RUN_TS
from tallyspark.plans.workbooks import hand_back_sheets, updated_task_sheets
from tallyspark.schemas import OUTCOMES, SHEET_ROWS
from tallyspark.sources.workbook_writer import column_name, write_workbooks
from tallyspark.sources.workbooks import read_task_sheets
from tests import brute
from tests.conftest import data_root


def expected_rows(folder):
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    rows = read("return_sheet_rows")
    found = brute.decide(brute.intake(rows), read("return_attempts"), read("login_failures"))
    out, widths = [], {}
    for row in rows:
        cells, result = list(row["cells"]), found.get((row["source_file"], row["row_number"]))
        if result:
            cells += [None] * (16 - len(cells))
            if result["success"] or "human review" in result["return_status"].lower():
                cells[9] = "Done" if result["success"] else "Needs Review"
            refund = cells[13] if result["refund_amount"] is None else f"{result['refund_amount']:.2f}"
            cells[11:16] = result["return_id"], result["return_status"], refund, RUN_TS, result["log_message"]
        widths[row["source_file"]] = max(widths.get(row["source_file"], 0), len(cells))
        out.append((row["source_file"], row["row_number"], cells))
    out = [(name, number, [c or None for c in cells] + [None] * (widths[name] - len(cells))) for name, number, cells in out]
    return sorted((row for row in out if any(row[2])), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sheets_come_back_with_their_results(spark, folder):
    tables = os.path.join(data_root(), folder)
    expected = expected_rows(tables)
    for dry_run in (True, False):
        found = updated_task_sheets(spark, tables, dry_run)
        assert found.schema == SHEET_ROWS
        assert sorted(((r[0], r[1], list(r[2])) for r in found.collect()), key=str) == expected
    assert any(row[2][14:15] == [RUN_TS] for row in expected)


def test_a_dry_run_writes_nothing(spark, scratch):
    rows = spark.createDataFrame([("a.xlsx", 2, ["x"])], SHEET_ROWS)
    found = hand_back_sheets(rows, spark.createDataFrame([], OUTCOMES), f"{scratch}/dry", dry_run=True)
    assert [tuple(r) for r in found.collect()] == [("a.xlsx", 2, ["x"])] and not os.path.exists(f"{scratch}/dry")


def test_any_text_survives_and_long_sheets_stream(spark, scratch):
    # Made-up texts that XML or the file format treats in a special way.
    texts = ["<a href='x'>&amp;</a>", " \t two\nlines\r\n ", "_x0041_x000D_ _x", "\x01\x0b\x1f￾", "é 日本 😀", "0012", "=1+1", "TRUE", "1E5", "z" * 100_000]
    rows = [("deep/er/über 1.xlsx", 2, texts), ("deep/er/über 1.xlsx", 7, [None, "", "late"])]
    long = spark.range(2, 30_000).select(F.lit("long.xlsx").alias("source_file"), F.col("id").alias("row_number"), F.array(F.col("id").cast("string")).alias("cells"))
    table = spark.createDataFrame(rows, SHEET_ROWS).withColumn("width", F.lit(12)).unionByName(long.withColumn("width", F.lit(1)))
    listed = {r["source_file"]: r for r in write_workbooks(table, f"{scratch}/out", ["first"]).collect()}
    assert listed["long.xlsx"]["sheet_rows"] == 29_998
    assert listed["long.xlsx"]["bytes"] == os.path.getsize(f"{scratch}/out/long.xlsx")
    assert not [name for _, _, names in os.walk(f"{scratch}/out") for name in names if name.endswith(".part")]
    back = {(r[0], r[1]): r[2] for r in read_task_sheets(spark, f"{scratch}/out").collect()}
    assert back[rows[0][0], 2] == texts + [None, None] and back[rows[0][0], 7][:3] == [None, None, "late"]
    assert back["long.xlsx", 29_999] == ["29999"] and len(back) == 6 + 29_998
    assert zipfile.ZipFile(f"{scratch}/out/long.xlsx").testzip() is None
    with pytest.raises(Exception, match="inside its folder"):
        write_workbooks(table.withColumn("source_file", F.lit("../up.xlsx")), f"{scratch}/out", []).collect()


def test_column_names():
    assert [column_name(i) for i in (0, 25, 26, 701, 702)] == ["A", "Z", "AA", "ZZ", "AAA"]
