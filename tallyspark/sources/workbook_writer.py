"""Writing .xlsx workbooks: each file by one task, its rows streamed into the archive.

All cells are text, stored in the row itself, so memory holds a few rows at a time
however large a sheet is. Characters that XML can't hold are escaped the way the format
prescribes, and come back unchanged. The files go to any store that Arrow can write to:
a shared folder, HDFS, S3 or GCS.
"""

from __future__ import annotations

import posixpath
import re
import uuid
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from tallyspark.sources.stores import resolved_uri
from tallyspark.sources.tables import LayoutError

_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
#: The parts beside the sheet; {} stands for the sheet's name.
_PARTS = {
    "[Content_Types].xml":
        f'<Types xmlns="{_PACKAGE}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_TYPE}.worksheet+xml"/></Types>',
    "_rels/.rels":
        f'<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml":
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets><sheet name="{{}}" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels":
        f'<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}
#: Characters to escape, and an underscore that would read as the start of an escape.
_UNSAFE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ROWS_AT_ONCE = 500
WRITTEN = "source_file string, sheet_rows bigint, bytes bigint"


def column_name(i: int) -> str:
    """Letters of the 0-based column ``i``: A to Z, AA, AB and so on."""
    name, i = "", i + 1
    while i:
        i, rest = divmod(i - 1, 26)
        name = chr(65 + rest) + name
    return name


def _row_xml(number: int, cells: Sequence[str | None]) -> str:
    found = "".join(
        f'<c r="{column_name(i)}{number}" t="inlineStr"><is><t xml:space="preserve">'
        f'{escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", text))}</t></is></c>'
        for i, text in enumerate(cells) if text)
    return f'<row r="{number}">{found}</row>'


class _Workbook:
    """A workbook being written under a name of its own; it gets the right one when it is whole."""

    def __init__(self, store: FileSystem, root: str, name: str, header: Sequence[str], sheet: str):
        path = posixpath.normpath(name)
        if path.startswith(("/", "../")) or path in (".", ".."):
            raise LayoutError(f"{name}: a workbook's name must stay inside its folder")
        self.store, self.name, self.path = store, name, f"{root.rstrip('/')}/{path}"
        self.draft = f"{self.path}.{uuid.uuid4().hex}.part"
        store.create_dir(posixpath.dirname(self.path), recursive=True)
        self.file = store.open_output_stream(self.draft)
        self.archive = zipfile.ZipFile(self.file, "w", zipfile.ZIP_DEFLATED)
        for part, text in _PARTS.items():
            self._part(part).write((_HEAD + text.replace("{}", escape(sheet, {'"': "&quot;"}))).encode())
            self.open.close()
        self._part("xl/worksheets/sheet1.xml").write(f'{_HEAD}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
        self.waiting, self.last, self.n = [_row_xml(1, header)], 1, 0

    def _part(self, name: str):
        # Without the time of day, equal rows give equal files.
        part = zipfile.ZipInfo(name)
        part.compress_type = zipfile.ZIP_DEFLATED
        self.open = self.archive.open(part, "w", force_zip64=name.endswith("sheet1.xml"))
        return self.open

    def add(self, number: int, cells: Sequence[str | None]) -> None:
        if number <= self.last:
            raise LayoutError(f"{self.name}: row {number} comes after row {self.last}")
        self.waiting.append(_row_xml(number, cells))
        self.last, self.n = number, self.n + 1
        if len(self.waiting) >= _ROWS_AT_ONCE:
            self._flush()

    def _flush(self) -> None:
        self.open.write("".join(self.waiting).encode())
        self.waiting = []

    def close(self) -> tuple[str, int, int]:
        self._flush()
        self.open.write(b"</sheetData></worksheet>")
        self.open.close()
        self.archive.close()
        size = self.file.tell()
        self.file.close()
        self.store.move(self.draft, self.path)
        return self.name, self.n, size


def write_workbooks(rows: DataFrame, folder: str, header: Sequence[str], sheet: str = "Sheet1") -> DataFrame:
    """One workbook per ``source_file`` below ``folder``, each row at its ``row_number``.

    ``rows`` has ``source_file``, ``row_number`` (from 2, each once a file), ``cells`` and
    ``width``, the number of columns of the file. ``header`` fills row 1, going on with
    numbered names where the sheet is wider. The result lists the files; they are written
    when it is evaluated. A task that runs again replaces its files by equal ones.
    """
    place = resolved_uri(rows.sparkSession, folder, make=True)

    def write(batches):
        store, root = FileSystem.from_uri(place)
        book = None
        for batch in batches:
            done = []
            for name, number, cells, width in zip(*(batch.column(c).to_pylist() for c in ("source_file", "row_number", "cells", "width")), strict=True):
                if book is None or book.name != name:
                    if book is not None:
                        done.append(book.close())
                    names = [header[i] if i < len(header) else f"column {i + 1}" for i in range(width)]
                    book = _Workbook(store, root, name, names, sheet)
                book.add(number, cells)
            yield _listed(done)
        if book is not None:
            yield _listed([book.close()])

    dealt = rows.select("source_file", "row_number", "cells", "width").repartition("source_file")
    return dealt.sortWithinPartitions("source_file", F.col("row_number")).mapInArrow(write, WRITTEN)


def _listed(files: list[tuple[str, int, int]]) -> pa.RecordBatch:
    columns = zip(*files, strict=True) if files else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)],
                                      names=["source_file", "sheet_rows", "bytes"])
