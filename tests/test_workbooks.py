import datetime
import io
import os
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyspark.operators import tasks as tk
from tallyspark.sources.tables import LayoutError
from tallyspark.plans.workbooks import decode_task_sheets, ingest_payment_workbooks, intake_task_workbooks
from tallyspark.sources.workbooks import date_text, normalize_transactions, number_text, read_task_sheets, read_workbooks
from tests.conftest import data_root
from tests.xlsx import write_xlsx


def test_cells_rows_and_sheets(spark, scratch):
    folder = os.path.join(scratch, "returns", "2024-01-01")
    os.makedirs(folder)
    # Made-up sheet content covering skipped cells, skipped rows and a second sheet.
    rows = [(1, ["h1", "h2", "h3"]), (2, ["a", None, 3]), (4, [None, "x\ny", True]), (5, ["only"])]
    write_xlsx(os.path.join(folder, "sheet-1.xlsx"), [("Other", [(1, ["no"]), (2, ["skip"])]),
                                                      ("Tasks", rows)], active=1)
    write_xlsx(os.path.join(folder, "sheet-2.xlsx"), [("Tasks", rows)], inline=True)
    got = sorted((r["source_file"], r["row_number"], r["cells"])
                 for r in read_task_sheets(spark, scratch).collect())
    exp = []
    for f in ("returns/2024-01-01/sheet-1.xlsx", "returns/2024-01-01/sheet-2.xlsx"):
        exp += [(f, 2, ["a", None, "3"]), (f, 3, [None, None, None]), (f, 4, [None, "x\ny", "TRUE"]),
                (f, 5, ["only", None, None])]
    assert got == sorted(exp)
    named = read_workbooks(spark, os.path.join(folder, "sheet-1.xlsx"), sheet="Other").collect()
    assert [r["cells"] for r in named] == [["skip"]]
    with pytest.raises(Exception, match="no sheet named"):
        read_workbooks(spark, folder, sheet="Other").collect()


@pytest.mark.parametrize("width", [10, 11, 16])
def test_round_trip_of_sheet_rows(spark, scratch, width):
    table = pq.read_table(os.path.join(data_root(), "sf0.1", "return_sheet_rows.parquet")).to_pylist()
    # A sheet ends at its last row with a value, so blank rows after it don't come back.
    picked = [r for r in table if len(r["cells"]) == width and any(r["cells"])][:300]
    by_file = {}
    for r in picked:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, rs in by_file.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        # Header row plus the data rows; the header carries the full width.
        write_xlsx(path, [("Sheet1", [(1, [f"c{i}" for i in range(width)])]
                           + [(r["row_number"], r["cells"]) for r in rs])])
    back = read_task_sheets(spark, scratch)
    listed = {(r["source_file"], r["row_number"]) for r in picked}
    got = {(r["source_file"], r["row_number"]): r for r in tk.typed_task_rows(back).collect()
           if (r["source_file"], r["row_number"]) in listed}
    src = spark.createDataFrame(picked, "source_file string, row_number bigint, cells array<string>")
    exp = {(r["source_file"], r["row_number"]): r for r in tk.typed_task_rows(src).collect()}
    assert got == exp


def test_payments_workbook_normalised(spark, scratch):
    # Made-up payment lines: a date serial, a date text and the six columns.
    rows = [(1, ["Transaction_Time", "User_Id", "Transaction_Amt", "Narration", "Transaction_Type", "Txn_id"]),
            (2, [45292.5, 7, 861.5, "IMPS", "DEBIT", 1]),
            (3, ["2024-01-02 10:00:00", 8, 1299, "UPI", "CREDIT", 2])]
    write_xlsx(os.path.join(scratch, "data.xlsx"), [("Table 1", rows)])
    txns = normalize_transactions(read_workbooks(spark, scratch)).orderBy("txn_id").collect()
    assert txns[0]["txn_time"] == datetime.datetime(2024, 1, 1, 12, 0)
    assert txns[1]["txn_time"] == datetime.datetime(2024, 1, 2, 10, 0)
    assert [r["amount"] for r in txns] == [Decimal("861.50"), Decimal("1299.00")]
    write_xlsx(os.path.join(scratch, "wide.xlsx"), [("Table 1", [(1, ["a"] * 7), (2, ["1"] * 7)])])
    with pytest.raises(LayoutError):
        normalize_transactions(read_workbooks(spark, scratch))


def _workbook_bytes(scratch, name, *args, **kwargs):
    write_xlsx(os.path.join(scratch, name), *args, **kwargs)
    with open(os.path.join(scratch, name), "rb") as f:
        return f.read()


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
FILES = "source_file string, content binary"


def test_numbers_and_dates_as_text():
    assert [number_text(x) for x in ("861.0", "157.19999999999999", "1E+3", "1e-7", "-0", "0.10")] == [
        "861", "157.2", "1000", "0.0000001", "0", "0.1"]
    assert number_text("12345678901234567", every_digit=True) == "12345678901234567"
    assert date_text(45292.5) == "2024-01-01 12:00:00"
    assert date_text(1) == "1900-01-01 00:00:00" and date_text(61) == "1900-03-01 00:00:00"
    assert date_text(0.0, since_1904=True) == "1904-01-01 00:00:00"


def test_broken_sheets_are_reported_and_the_rest_read(spark, scratch):
    # Made-up sheets; the second breaks off as after a failed upload.
    cells = ["a", "b", "c", 157.2, 2, "", "OD1", "", "7 Days", " Pending ", "Flipkart"]
    good = _workbook_bytes(scratch, "a.xlsx", [("Tasks", [(1, list("abcdefghijk")), (3, cells), (4, cells[:3] + ["junk"] + cells[4:]), (5, [""])])])
    files = spark.createDataFrame([("a", good), ("b", good[:len(good) // 2]), ("c", b"")], FILES)
    tasks = intake_task_workbooks(files, f"{scratch}/out").collect()
    assert [(t["source_file"], t["row_number"], t["amount"], t["num_products"]) for t in tasks] == [("a", 3, Decimal("157.20"), 2)]
    assert {r["source_file"] for r in spark.read.parquet(f"{scratch}/out/unreadable").collect()} == {"b", "c"}
    assert [r["amount_text"] for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == ["junk"]
    rows = {r["row_number"]: r["cells"] for r in decode_task_sheets(files, f"{scratch}/rows").collect()}
    assert sorted(rows) == [2, 3, 4] and rows[2] == [None] * 11


def test_one_bad_cell_stops_no_other_file(spark, scratch):
    # Made-up sheets: a number far beyond the calendar in a date cell, and one that is no number.
    sheet = lambda cell: _workbook_bytes(scratch, "x.xlsx", [("Tasks", [(1, list("ab")), (2, ["text", cell])])])
    styles = f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    def dated(data, number):
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w") as new:
            for name in old.namelist():
                new.writestr(name, old.read(name).replace(b'<c r="B2"><v>7</v>', f'<c r="B2" s="1"><v>{number}</v>'.encode()))
            new.writestr("xl/styles.xml", styles)
        return out.getvalue()

    whole = sheet(7)
    rows = {"good": whole, "date": dated(whole, "45292"), "far": dated(whole, "12345678901"), "farther": dated(whole, "1e300"), "last": whole}
    files = spark.createDataFrame([*rows.items(), ("wrong", dated(whole, "4.5.2")), ("odd", dated(whole, "--"))], FILES)
    found = {r["source_file"]: r["cells"][1] for r in decode_task_sheets(files, f"{scratch}/out").collect()}
    assert found == {"good": "7", "date": "2024-01-01 00:00:00", "far": "12345678901", "farther": "1" + "0" * 300, "last": "7"}
    assert {r["source_file"] for r in spark.read.parquet(f"{scratch}/out/unreadable").collect()} == {"wrong", "odd"}


def test_payment_exports_keep_long_ids_and_fail_as_a_whole(spark, scratch):
    head = (1, list("abcdef"))
    # Made-up lines: a 17-digit reference as text, a blank row and a repeated line.
    line = ["2024-01-02 10:00:00", 8, 1299.5, " upi", "CREDIT", "90000000000000205"]
    good = _workbook_bytes(scratch, "p.xlsx", [("About", [(1, ["x"])]), ("Table 1", [head, (2, line), (3, [""]), (5, line), (6, [None] * 5 + [7])])])
    rows = ingest_payment_workbooks(spark.createDataFrame([("p", good)], FILES), f"{scratch}/good").collect()
    full = (datetime.datetime(2024, 1, 2, 10), 8, Decimal("1299.50"), " upi", "CREDIT", 90000000000000205)
    assert sorted(map(tuple, rows), key=str) == sorted([full, full, (None,) * 5 + (7,)], key=str)
    assert spark.read.parquet(f"{scratch}/good/report").first()["row_count"] == 3
    wrong = {"width": [("Table 1", [(1, list("abcdefg"))])], "name": [("Table 2", [head])],
             "time": [("Table 1", [head, (2, ["soon", *line[1:]])])], "number": [("Table 1", [head, (2, [*line[:5], "7.5"])])]}
    for what, sheets in wrong.items():
        files = spark.createDataFrame([("p", good), (what, _workbook_bytes(scratch, f"{what}.xlsx", sheets))], FILES)
        with pytest.raises(Exception):
            ingest_payment_workbooks(files, f"{scratch}/{what}")
        assert not [f for _, _, names in os.walk(f"{scratch}/{what}") for f in names if f.endswith(".parquet")]
