"""Spreadsheet workbooks (.xlsx): the first sheet, first row as header.

Files are listed and read by Spark's ``binaryFile`` source, one row per
workbook, and decoded inside the tasks with ``zipfile`` and ``xml.etree``
(no spreadsheet library is needed). Cells come out as text; the header then
goes through the same alias rules and date layouts as uploaded CSV files,
so a workbook and a CSV export with the same content load the same rows.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Decoding runs in the tasks; ship this module with them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL_NS)
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of an .xlsx file, every cell as text."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in item.iter(f"{{{_NS['m']}}}t")))
    sheet = ElementTree.fromstring(book.read(_first_sheet_path(book)))
    dates = _date_styles(book)
    settings = ElementTree.fromstring(book.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    first_day = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    rows: list[list[str | None]] = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for cell in row.findall("m:c", _NS):
            kind = cell.get("t")
            value = cell.find("m:v", _NS)
            if kind == "s" and value is not None:
                text = shared[int(value.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                text = value.text if value is not None else None
                if text and kind in (None, "n"):
                    text = _number_text(text, int(cell.get("s", 0)) in dates, first_day)
            cells[_column_index(cell.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ElementTree.fromstring(book.read("xl/styles.xml"))
    dates = {*range(14, 23), *range(45, 48)}  # built-in date and time formats
    for fmt in styles.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\\.|\[(?![hms]+\])[^\]]*\]', "", fmt.get("formatCode").lower())
        if re.search("[ymdhs]", code.replace("general", "")):
            dates.add(int(fmt.get("numFmtId")))
    return {i for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _number_text(value: str, is_date: bool, first_day: datetime) -> str:
    """A number cell as a timestamp or as decimal text without exponent."""
    if is_date:
        # Serial 60 is a day that never was, so earlier days of that calendar lie one later.
        days = float(value) + (first_day.year == 1899 and float(value) < 60)
        moment = first_day + timedelta(seconds=round(days * 86400))
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    return format(Decimal(value), "f") if "e" in value.lower() else value


def _csv_field(text: str | None) -> str:
    if text is None:
        return ""
    if any(ch in text for ch in ',"\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = read_first_sheet(bytes(content))
            text = "\n".join(",".join(_csv_field(v) for v in row) for row in rows)
            out.append((path, text))
        yield pd.DataFrame(out, columns=["source_file", "content"])


def read_workbooks(spark: SparkSession, path: str, dataset_id: str | None = None) -> DataFrame:
    """Load every ``.xlsx`` under ``path`` into activity rows, with the
    workbook's file name in ``source_file``.

    Each workbook becomes an upload (its first sheet as CSV text) and is then
    loaded by ``ingest_upload_files``: header aliases, date layouts, typed
    measures; a workbook with an unparsable date is rejected whole.
    """
    from revlens.sources.uploads import ingest_upload_files

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    decoded = files.mapInPandas(_decode, "source_file string, content string")
    uploads = decoded.select(
        F.xxhash64("source_file").alias("file_id"), F.lit(dataset_id).cast("string").alias("dataset_id"),
        F.regexp_extract("source_file", r"([^/]+)$", 1).alias("filename"), F.lit("upload").alias("source_type"),
        F.lit(None).cast("timestamp_ntz").alias("uploaded_at"), F.lit(None).cast("bigint").alias("owner_id"),
        "content", "source_file")
    rows = ingest_upload_files(uploads.drop("source_file"))
    names = uploads.select("file_id", "source_file")
    return rows.join(names, on="file_id").drop("file_id")
