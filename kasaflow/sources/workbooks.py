"""``.xlsx`` workbooks, from a folder or a table of their bytes, as the two workbook tables.

Workbooks are decoded on the executors (``mapInPandas``), many files per
task; a workbook cannot be split, so parallelism comes from the number of
files.  Each workbook's first sheet in tab order gives one
``workbook_files`` row (name, arrival time, sheet name, header row, size)
and one ``workbook_rows`` row per data row with the cell texts.  Numbers are
written in plain digits, date-formatted cells as ``YYYY-MM-DD HH:MM:SS`` by
the workbook's own date system, skipped cells as ``''`` and trailing empty
cells are left off.  A file that cannot be decoded gets a NULL sheet name
and header and no rows.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasaflow.session import materialize

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_M = "{" + _NS["m"] + "}"
# Built-in number formats that display dates or times (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
# Day 0 of both date systems.  The first one counts a 29 February 1900 that
# never was, so its days before March 1900 are one later.
_DAY_0 = {"1900": _dt.datetime(1899, 12, 30), "1904": _dt.datetime(1904, 1, 1)}
_FALSE_LEAP_DAY = 60

ROWS_PER_BATCH = 10_000

DECODED_SCHEMA = ("file_name string, received_at timestamp_ntz, sheet_name string, "
                  "header array<string>, n_bytes bigint, row_nr int, cells array<string>")


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _string_text(item) -> str:
    """The text of a string item, all formatted runs joined; reading aids beside it don't count."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in item.findall(path, _NS))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_string_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.iter(_M + "numFmt"):
        custom[int(nf.get("numFmtId"))] = nf.get("formatCode", "")
    dates = set()
    xfs = root.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, "")).lower()
        if fid in _DATE_FORMAT_IDS or (fid in custom and re.search(r"[ymdhs]", code)):
            dates.add(i)
    return dates


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str, _dt.datetime]:
    """Name and file of the first sheet, and day 0 of the workbook's dates."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(_PKG_REL) if r.get("Id") == rid)
    target = target.lstrip("/")
    settings = wb.find("m:workbookPr", _NS)
    later = settings is not None and settings.get("date1904") in ("1", "true")
    return sheet.get("name"), target if target.startswith("xl/") else "xl/" + target, _DAY_0["1904" if later else "1900"]


def _date_text(days: float, day_0: _dt.datetime) -> str:
    if day_0 == _DAY_0["1900"] and days < _FALSE_LEAP_DAY:
        days += 1
    return (day_0 + _dt.timedelta(seconds=round(days * 86_400))).strftime("%Y-%m-%d %H:%M:%S")


def _number_text(v: str) -> str:
    """A number in plain digits, without a fraction if it is whole."""
    number = Decimal(repr(float(v))) if re.search("[.eE]", v) else Decimal(v)
    text = f"{number:f}"
    return (text.rstrip("0").rstrip(".") if "." in text else text) or "0"


def _cell_text(c, strings: list[str], dates: set[int], day_0: _dt.datetime) -> str:
    t = c.get("t", "n")
    if t == "inlineStr":
        item = c.find("m:is", _NS)
        return "" if item is None else _string_text(item)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return ""
    if t == "s":
        return strings[int(v.text)]
    if t == "n":
        return _date_text(float(v.text), day_0) if int(c.get("s", "0")) in dates else _number_text(v.text)
    if t == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def decode_workbook(content: bytes) -> tuple[str, list[list[str]]]:
    """The first sheet's name and its rows of cell texts (header first)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings, dates = _shared_strings(z), _date_styles(z)
        name, path, day_0 = _first_sheet(z)
        rows: list[list[str]] = []
        for _, el in ET.iterparse(io.BytesIO(z.read(path))):
            if el.tag != _M + "row":
                continue
            cells: list[str] = []
            for c in el.findall("m:c", _NS):
                idx = _column_index(c.get("r")) if c.get("r") else len(cells)
                cells.extend([""] * (idx - len(cells)))
                cells.append(_cell_text(c, strings, dates, day_0))
            while cells and cells[-1] == "":
                cells.pop()
            r = int(el.get("r", len(rows) + 1))
            rows.extend([[] for _ in range(r - 1 - len(rows))])
            rows.append(cells)
            el.clear()
    return name, rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_name", "received_at", "sheet_name", "header", "n_bytes", "row_nr", "cells"]
    out = []
    for pdf in batches:
        for path, mtime, length, content in zip(pdf["path"], pdf["modificationTime"],
                                                 pdf["length"], pdf["content"]):
            received = pd.Timestamp(mtime).tz_localize(None) if pd.notna(mtime) else None
            try:
                sheet, rows = decode_workbook(content)
                header = rows[0] if rows else []
            except Exception:
                sheet, rows, header = None, [], None
            out.append((path, received, sheet, header, int(length), None, None))
            out += [(path, received, None, None, None, i, cells) for i, cells in enumerate(rows[1:], start=1)]
            if len(out) >= ROWS_PER_BATCH:
                yield pd.DataFrame(out, columns=columns)
                out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def decode_records(binary_files: DataFrame) -> DataFrame:
    """File and row records of ``binaryFile`` rows (path, modificationTime, length, content)."""
    return binary_files.select("path", "modificationTime", "length", "content").mapInPandas(
        _decode_batches, DECODED_SCHEMA)


def decode_folder(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every workbook below ``folder`` decoded into file and row records."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return decode_records(files)


def decode_table(raw: DataFrame) -> DataFrame:
    """File and row records of a table of workbooks (``file_name``, ``received_at``, ``content``)."""
    return decode_records(raw.select(
        F.col("file_name").alias("path"), F.col("received_at").alias("modificationTime"),
        F.coalesce(F.octet_length("content"), F.lit(0)).alias("length"), "content"))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``workbook_files`` and ``workbook_rows`` tables of decoded records."""
    files = (decoded.where(F.col("row_nr").isNull())
             .select("file_name", "received_at", "sheet_name", "header", "n_bytes"))
    rows = decoded.where(F.col("row_nr").isNotNull()).select("file_name", "row_nr", "cells")
    return files, rows


def read_workbook_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Decodes the folder once (stored in the scratch folder) and returns both tables."""
    return split_decoded(materialize(decode_folder(spark, folder), "workbooks"))
