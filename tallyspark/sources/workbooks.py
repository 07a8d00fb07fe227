"""Reading .xlsx workbooks: one file per unit of work, decoded on the executors.

``mapInArrow`` opens each workbook's bytes in one task and emits one row per sheet row:
the file, the row number and the cells as text. Files are read in parallel; a single
file is never split. Its sheet is parsed twice as a stream, first for its width and its
last row, then for the cells, so memory holds a few thousand rows at a time and a file
that breaks off gives no rows at all.

Numbers come as the shortest decimal text of the stored double, numbers with a date
format as ``YYYY-MM-DD hh:mm:ss``. Skipped and empty cells are NULL, skipped rows come as
all-NULL rows. The active sheet is read unless a sheet is named.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark import schemas
from tallyspark.sources.stores import resolved_uri
from tallyspark.sources.tables import LayoutError

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
#: Number formats of the file format that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format code that are shown as they stand, or name a colour or a locale.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
#: What opening and parsing raise for a file that is no whole workbook.
BROKEN = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, ArithmeticError,
          NotImplementedError)
_ROWS_AT_ONCE = 5000
DECODED = "source_file string, row_number bigint, cells array<string>, error string"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isdigit():
            break
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of a cell or shared entry, formatted runs joined, reading aids left out."""
    parts = [node.findtext(_M + "t") or "", *(r.findtext(_M + "t") or "" for r in node.iterfind(_M + "r"))]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def number_text(stored: str, every_digit: bool = False) -> str:
    """A stored number as the shortest plain decimal text of the same double.

    ``every_digit`` keeps whole numbers as they are written, beyond a double's precision.
    """
    exact = Decimal(stored)
    if not (every_digit and exact == exact.to_integral_value()):
        exact = Decimal(repr(float(stored)))
    text = format(exact, "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def date_text(serial: float, since_1904: bool = False) -> str:
    """A date serial as text, to the nearest second; day 60 of 1900 never was."""
    start = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 31 if serial < 60 else 30)
    return str(start + timedelta(seconds=int(serial * 86400 + 0.5)))


class Workbook:
    """One sheet of a workbook. Raises one of ``BROKEN`` for what can't be opened."""

    def __init__(self, data: bytes, sheet: str | None = None, every_digit: bool = False):
        self.every_digit = every_digit
        self.files = zipfile.ZipFile(io.BytesIO(data))
        book = self._xml("xl/workbook.xml")
        setting = book.find("m:workbookPr", _NS)
        self.since_1904 = setting is not None and setting.get("date1904") in ("1", "true")
        self.path = self._sheet_path(book, sheet)
        names = self.files.namelist()
        self.shared = [_text_of(x) for x in self._xml("xl/sharedStrings.xml")] if "xl/sharedStrings.xml" in names else []
        self.dates = self._date_styles(self._xml("xl/styles.xml")) if "xl/styles.xml" in names else []
        self.width, self.last = 0, 0
        for number, cells in self._rows():
            self.width = max(self.width, *(i + 1 for i in cells), 0)
            if any(v is not None for v in cells.values()):
                self.last = max(self.last, number)

    def _xml(self, name: str):
        return ET.fromstring(self.files.read(name))

    def _sheet_path(self, book, sheet: str | None) -> str:
        sheets = book.findall("m:sheets/m:sheet", _NS)
        if sheet is None:
            view = book.find("m:bookViews/m:workbookView", _NS)
            chosen = sheets[int(view.get("activeTab", "0")) if view is not None else 0]
        else:
            chosen = next((s for s in sheets if s.get("name") == sheet), None)
            if chosen is None:
                raise ValueError(f"workbook has no sheet named {sheet!r}")
        targets = {x.get("Id"): x.get("Target") for x in self._xml("xl/_rels/workbook.xml.rels")}
        return posixpath.join("/xl", targets[chosen.get("{%s}id" % _NS["r"])]).lstrip("/")

    @staticmethod
    def _date_styles(styles) -> list[bool]:
        own = {f.get("numFmtId"): _LITERAL.sub("", f.get("formatCode", "")).split(";")[0].lower()
               for f in styles.iterfind("m:numFmts/m:numFmt", _NS)}
        kinds = [x.get("numFmtId", "0") for x in styles.iterfind("m:cellXfs/m:xf", _NS)]
        return [bool(re.search("[dmyhs]", own[k])) and own[k] != "general" if k in own else int(k) in _DATE_FORMATS for k in kinds]

    def _value(self, cell) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(_M + "is")
            return None if node is None else _text_of(node) or None
        stored = cell.findtext(_M + "v")
        if not stored:
            return None
        if kind == "s":
            return self.shared[int(stored)] or None
        if kind == "b":
            return "TRUE" if stored.strip() == "1" else "FALSE"
        if kind != "n":
            return stored
        style = int(cell.get("s", "0"))
        if style < len(self.dates) and self.dates[style]:
            try:
                return date_text(float(stored), self.since_1904)
            except OverflowError:  # beyond the calendar: no date, whatever its format says
                pass
        return number_text(stored, self.every_digit)

    def _rows(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        number = 0
        with self.files.open(self.path) as stream:
            for _, row in ET.iterparse(stream):
                if row.tag == _M + "row":
                    number, at, cells = int(row.get("r", number + 1)), -1, {}
                    for cell in row.iterfind(_M + "c"):
                        at = _column_index(cell.get("r")) if cell.get("r") else at + 1
                        cells[at] = self._value(cell)
                    yield number, cells
                    row.clear()

    def rows(self, first: int = 2) -> Iterator[tuple[int, list[str | None]]]:
        """(row number, cells) from row ``first`` to the last that holds a value."""
        due = first
        for number, cells in self._rows():
            if first <= number <= self.last:
                for skipped in range(due, number):
                    yield skipped, [None] * self.width
                yield number, [cells.get(i) for i in range(self.width)]
                due = number + 1


def decoded_workbooks(files: DataFrame, sheet: str | None = None, width: int | None = None,
                      strict: bool = False, every_digit: bool = False) -> DataFrame:
    """Rows below the header of each workbook in ``files`` (``source_file``, ``content``).

    A file that can't be opened gives one row that holds only its name and ``error``; with
    ``strict`` it fails the job. With ``width``, so does a sheet of another width.
    """
    def decode(batches):
        def rows_of(name, content):
            try:
                book = Workbook(content, sheet, every_digit)
            except BROKEN as wrong:
                if strict:
                    raise LayoutError(f"{name}: {wrong}") from wrong
                yield name, None, None, f"{type(wrong).__name__}: {wrong}"
                return
            if width is not None and book.width != width:
                raise LayoutError(f"{name}: expected {width} columns, found {book.width}")
            for number, cells in book.rows():
                yield name, number, cells, None

        for batch in batches:
            for i in range(batch.num_rows):
                held = []
                for row in rows_of(*(batch.column(c)[i].as_py() for c in ("source_file", "content"))):
                    held.append(row)
                    if len(held) == _ROWS_AT_ONCE:
                        yield _batch(held)
                        held = []
                if held:
                    yield _batch(held)

    # Compressed sheets are small beside their rows: deal them out before decoding.
    return files.select("source_file", "content").repartition("source_file").mapInArrow(decode, DECODED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.list_(pa.string()), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["source_file", "row_number", "cells", "error"])


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks below the folder ``path``: ``source_file`` relative to it, and ``content``."""
    root = resolved_uri(spark, path, follow=False)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    inside = F.element_at(F.split("path", re.escape(root.rstrip("/") + "/"), 2), -1)
    return files.select(inside.alias("source_file"), "content")


def read_task_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Every row from row 2 of each workbook's active sheet below ``path``.

    Files that can't be opened give no rows; ``decoded_workbooks`` names them.
    """
    return decoded_workbooks(workbook_files(spark, path)).where("error IS NULL").drop("error")


def read_workbooks(spark: SparkSession, path: str, sheet: str = "Table 1") -> DataFrame:
    """Every row below the header of the named sheet of each workbook under ``path``."""
    return decoded_workbooks(workbook_files(spark, path), sheet, strict=True, every_digit=True).drop("error")


_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _readable(cell: Column, value: Column, what: str) -> Column:
    """``value``, or an error that ends the job where a cell holds something else."""
    wrong = F.raise_error(F.concat(F.lit(f"unreadable {what}: "), cell))
    return F.when(cell.isNull(), None).when(value.isNotNull(), value).otherwise(wrong)


def _excel_time(c: Column) -> Column:
    """Date text, or a date serial (days since 1899-12-30), as timestamp_ntz."""
    seconds = F.round(F.when(c.rlike(_NUMBER), c).try_cast("double") * 86400).cast("decimal(18,6)")
    serial = F.expr("TIMESTAMP_NTZ'1899-12-30 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.coalesce(F.when(c.rlike(_TIME), c).try_cast("timestamp_ntz"), serial)


def _whole(c: Column) -> Column:
    number = c.try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number).try_cast("bigint")


def payment_lines(raw: DataFrame) -> DataFrame:
    """Six cells by position in the typed payments layout; rows without any value are left out.

    A time or number that can't be read ends the job. Long ids keep every digit.
    """
    c = [F.get(F.col("cells"), i) for i in range(6)]
    return raw.where(F.exists("cells", lambda x: x.isNotNull())).select(
        _readable(c[0], _excel_time(c[0]), "time").alias("txn_time"), _readable(c[1], _whole(c[1]), "user_id").alias("user_id"),
        _readable(c[2], c[2].try_cast(schemas.MONEY), "amount").alias("amount"), c[3].alias("narration"), c[4].alias("txn_type"),
        _readable(c[5], _whole(c[5]), "txn_id").alias("txn_id"))


def normalize_transactions(raw: DataFrame) -> DataFrame:
    """``payment_lines`` after a check that every row has six cells."""
    widths = raw.agg(F.min(F.size("cells")).alias("lo"), F.max(F.size("cells")).alias("hi")).first()
    if widths["lo"] is not None and (widths["lo"], widths["hi"]) != (6, 6):
        raise LayoutError(f"expected 6 columns, found widths {widths['lo']} to {widths['hi']}")
    return payment_lines(raw)
