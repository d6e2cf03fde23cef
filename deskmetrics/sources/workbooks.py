"""Workbook (.xlsx) ingestion: a folder of exports, first sheet of each, as text columns.

Files are listed and read by Spark's ``binaryFile`` source, so they spread over
tasks; each task unpacks its workbooks with a small Office Open XML reader
(zip archive, shared strings, inline strings, serial dates) and hands its rows
on as Arrow columns. Column names come from the header rows, found first by a
light pass that stops after each sheet's first row.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice, zip_longest
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The task-side reader is shipped with each job, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_CODE = re.compile(r"(?<!\\)[ymdhs]", re.IGNORECASE)
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
CHUNK_ROWS = 10_000
READ_BYTES = 1 << 16


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.findall("m:numFmts/m:numFmt", _NS)
    }
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, ""))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _DATE_CODE.search(code)):
            dates.add(i)
    return dates


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _serial_text(value: str) -> str:
    moment = _EXCEL_EPOCH + dt.timedelta(days=float(value))
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    return moment.strftime("%Y-%m-%d") if moment.time() == dt.time() else moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(kind: str, style: str, value: str, strings: list[str], dates: set[int]) -> str:
    """The text shown for the stored ``value`` of a cell of this kind and style."""
    if kind == "s":
        return strings[int(value)]
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "n" and int(style) in dates:
        return _serial_text(value)
    return value


def _parsed_rows(sheet: BinaryIO, strings: list[str], dates: set[int]) -> Iterator[list[str | None]]:
    """Rows of a sheet's XML, handed on while it is read: no tree of it is built, which would take most of the time."""
    row_tag, cell_tag, inline_tag, text_tag, value_tag = (f"{_NS['m']} {name}" for name in ("row", "c", "is", "t", "v"))
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    rows: list[list[str | None]] = []
    row: list[str | None] = []
    cell: dict[str, str] = {}
    pieces: list[str] = []
    places: dict[str, int] = {}
    wanted, text, seen = value_tag, None, 0

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row, cell, wanted, text, seen
        if tag == wanted:
            pieces.clear()
        elif tag == cell_tag:
            cell, text = attributes, None
            wanted = text_tag if attributes.get("t") == "inlineStr" else value_tag
        elif tag == inline_tag:
            text = "" if wanted == text_tag else None
        elif tag == row_tag:
            row, seen = [], 0

    def end(tag: str) -> None:
        nonlocal text, seen
        if tag == wanted:
            if pieces:
                text = (text or "") + "".join(pieces)
        elif tag == cell_tag:
            if text is not None and wanted == value_tag:
                text = _cell_text(cell.get("t", "n"), cell.get("s", "0"), text, strings, dates)
            place, ref = seen, cell.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                place = places.get(letters)
                if place is None:
                    place = places[letters] = _column_index(letters)
            seen += 1
            if place == len(row):
                row.append(text)
            elif place >= 0:
                row.extend([None] * (place + 1 - len(row)))
                row[place] = text
        elif tag == row_tag:
            rows.append(row)

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, pieces.append
    ended = False
    while not ended:
        data = sheet.read(READ_BYTES)
        ended = not data
        parser.Parse(data, ended)
        yield from rows
        rows.clear()


def sheet_rows(content: bytes, limit: int | None = None) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (gaps filled with None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, dates = _shared_strings(zf), _date_styles(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            yield from islice(_parsed_rows(sheet, strings, dates), limit)


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        firsts = [next(sheet_rows(content.as_py(), limit=1), []) for content in batch["content"]]
        headers = pa.array([[h for h in first if h is not None] for first in firsts], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch["path"], headers], ["path", "header"])


def _records(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of the workbooks with the texts under ``columns``, handed on in batches of at most ``CHUNK_ROWS``."""
    names = [*(f"c{i}" for i in range(len(columns))), "source_path", "sheet_row"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content.as_py())
                places = {h: i for i, h in enumerate(next(rows, [])) if h is not None}
                filled = ((n, row) for n, row in enumerate(rows, start=1) if row.count(None) < len(row))
                while chunk := list(islice(filled, CHUNK_ROWS)):
                    cells = dict(enumerate(zip_longest(*(row for _, row in chunk))))
                    blank = [None] * len(chunk)
                    texts = [pa.array(cells.get(places.get(c), blank), pa.string()) for c in columns]
                    paths, numbers = pa.array([path.as_py()] * len(chunk)), pa.array([n for n, _ in chunk], pa.int32())
                    yield pa.RecordBatch.from_arrays([*texts, paths, numbers], names)

    return records


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.[xX][lL][sS][xX]", columns: list[str] | None = None) -> DataFrame:
    """All rows of the first sheet of every workbook under ``path``, as string columns.

    The first sheet row of each workbook is its header; columns are the union
    of the headers, by path and then position, unless ``columns`` is given. Every value
    is text (dates shown as ``yyyy-MM-dd[ HH:mm:ss]``); ``source_path`` and
    ``sheet_row`` say where each row came from.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    if columns is None:
        headers = files.select("path", "content").mapInArrow(_headers, "path string, header array<string>")
        distinct = headers.groupBy("header").agg(F.min("path").alias("path")).orderBy("path").collect()
        columns = list(dict.fromkeys(h for row in distinct for h in (row.header or [])))
    texts = "".join(f"c{i} string, " for i in range(len(columns)))
    records = files.select("path", "content").mapInArrow(_records(columns), f"{texts}source_path string, sheet_row int")
    return records.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)], "source_path", "sheet_row")
