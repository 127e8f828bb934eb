"""Reading sheet 0 of many workbooks (``.xlsx``) as one table.

Carrier invoices and shipment exports often arrive as workbooks.  A workbook
is a zip archive and cannot be split, so each file is decoded by one task:
``binaryFile`` lists and loads the files, and ``mapInPandas`` decodes sheet
0 on the executors with the standard library (``zipfile`` and an
incremental XML parser), emitting one row of cell texts per sheet row.  The
first row of each sheet is its header; columns are then matched by name, so
workbooks with different column orders or extra columns combine into one
table.  Shared strings, inline strings, booleans, skipped cells and date
serials are handled.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shipaudit.session import materialize

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_SHEET_DATA, _ROW, _CELL, _TEXT = f"{_MAIN}sheetData", f"{_MAIN}row", f"{_MAIN}c", f"{_MAIN}t"

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_ROWS_PER_BATCH = 10_000

# Workbooks that a task holds at once: as many as fit into these bytes, or one.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORKBOOK_BYTES = 4 << 20

CELL_SCHEMA = "source_file string, source_row long, cells array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if el.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
            el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = styles.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
    xfs = styles.find(f"{_MAIN}cellXfs")
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                out.add(i)
    return out


def _serial_text(value: str) -> str:
    serial = float(value)
    stamp = _EXCEL_EPOCH + dt.timedelta(days=serial)
    if serial == int(serial):
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ")


def _cell_text(cell: ET.Element, shared: list[str], dates: set[int]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return "".join([t.text or "" for t in node.iter(_TEXT)]) if node is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "True" if v.text == "1" else "False"
    if kind == "n" and int(cell.get("s", "0")) in dates:
        return _serial_text(v.text)
    return v.text


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts) of every non-empty row of sheet 0, in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        dates = _date_styles(z)
        with z.open(_first_sheet_path(z)) as fh:
            previous, table = 0, None
            for event, el in ET.iterparse(fh, events=("start", "end")):
                if event == "start":
                    table = el if el.tag == _SHEET_DATA else table
                    continue
                if el.tag != _ROW:
                    continue
                values: list[str | None] = []
                for pos, cell in enumerate(el.findall(_CELL)):
                    idx = _column_index(cell.get("r", "")) if cell.get("r") else pos
                    idx = pos if idx < 0 else idx
                    while len(values) < idx:
                        values.append(None)
                    values.append(_cell_text(cell, shared, dates))
                number = int(el.get("r")) if el.get("r") else previous + 1
                previous = number
                yield number, values
                # The sheet lets go of its finished rows, or it would stay in memory as a whole.
                table.clear()


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            buf = []
            for n, values in sheet_rows(bytes(content)):
                buf.append((path, n, values))
                if len(buf) >= _ROWS_PER_BATCH:
                    yield pd.DataFrame(buf, columns=["source_file", "source_row", "cells"])
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=["source_file", "source_row", "cells"])


def workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx", recursive: bool = True) -> DataFrame:
    """One row per sheet-0 row of every workbook under ``path``: file, row number, cell texts.

    The rows are written to the checkpoint folder.  A task that has many
    workbooks takes a few at a time into memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", recursive)
        .load(path)
        .select("path", "content")
    )
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, _WORKBOOK_BYTES)
    try:
        return materialize(files.mapInPandas(_decode, CELL_SCHEMA))
    finally:
        spark.conf.set(_BATCH_BYTES, before)
