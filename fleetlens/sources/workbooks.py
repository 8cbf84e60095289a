"""Reading spreadsheet workbooks (.xlsx) into raw rows of text cells.

Spark reads the files, from a folder or as a column of a table; each file is
decoded inside a task by ``mapInPandas`` with the standard library's ``zipfile``
and XML parser, so files are decoded in parallel across executors. A single
workbook must fit in one task's memory. Output: one row per non-header sheet
row, with ``cells`` mapping the sheet's header text to the cell's text. A file
that cannot be read gives one row that tells why in ``error``.

Decoding covers shared and inline strings, rich-text runs, skipped (sparse)
cells, cached formula results, booleans, and numbers formatted as dates in
either the 1900 or the 1904 date system (emitted as ISO text).
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


def _text(node) -> str:
    """Plain text, or that of all formatted runs; phonetic hints are not shown."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.iterfind(path, NS))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + ord(ch) - 64
    return index - 1


def _is_date_format(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", bare))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iterfind("m:numFmts/m:numFmt", NS)}
    dated = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(i)
    return dated


def _serial_to_text(value: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    stamp = base + dt.timedelta(days=value)
    if stamp.time() == dt.time(0):
        return stamp.date().isoformat()
    return stamp.isoformat(sep=" ", timespec="seconds")


def _number_text(raw: str) -> str:
    number = float(raw)
    return str(int(number)) if number.is_integer() and "e" not in raw.lower() else raw


def decode_workbook(name: str, content: bytes) -> list[tuple[str, str, int, dict]]:
    """All non-header rows of every sheet of one workbook."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        pr = workbook.find("m:workbookPr", NS)
        date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iterfind("pr:Relationship", NS)}
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(
                book.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
        dated = _date_styles(book)
        for sheet in workbook.iterfind("m:sheets/m:sheet", NS):
            target = targets[sheet.get(f"{{{NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            root = ElementTree.fromstring(book.read(path))
            header: dict[int, str] | None = None
            for row in root.iterfind("m:sheetData/m:row", NS):
                values = {}
                for cell in row.iterfind("m:c", NS):
                    kind = cell.get("t", "n")
                    v = cell.find("m:v", NS)
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        text = _text(cell.find("m:is", NS))
                    elif kind == "b" and v is not None:
                        text = "TRUE" if v.text == "1" else "FALSE"
                    elif v is None or v.text is None:
                        continue
                    elif kind in ("str", "e"):
                        text = v.text
                    elif int(cell.get("s", "0")) in dated:
                        text = _serial_to_text(float(v.text), date1904)
                    else:
                        text = _number_text(v.text)
                    values[_column_index(cell.get("r"))] = text
                if not any(text.strip() for text in values.values()):
                    continue
                if header is None:
                    header = values
                    continue
                cells = {header.get(i, f"column_{i + 1}"): t for i, t in values.items()}
                out.append((name, sheet.get("name"), int(row.get("r")), cells))
    return out


def _decode_batches(batches, kept: list[str]):
    for files in batches:
        for file in files.to_dict("records"):
            try:
                rows = [(sheet, row_no, cells, None) for _, sheet, row_no, cells in decode_workbook("", bytes(file["content"] or b""))]
            except Exception as error:  # whatever is wrong with one file, the others are read
                rows = [(None, None, None, f"{type(error).__name__}: {error}")]
            found = pd.DataFrame(rows, columns=["sheet_name", "row_no", "cells", "error"]).astype({"row_no": "Int32"})
            for name in reversed(kept):
                found.insert(0, name, [file[name]] * len(rows))
            yield found


def read_workbooks(files: DataFrame) -> DataFrame:
    """Raw rows of the workbooks in the column ``content``; all other columns are kept."""
    kept = files.drop("content")
    rows = StructType([*kept.schema.fields, StructField("sheet_name", StringType()), StructField("row_no", IntegerType()),
                       StructField("cells", MapType(StringType(), StringType())), StructField("error", StringType())])
    names = kept.columns
    return files.mapInPandas(lambda batches: _decode_batches(batches, names), rows)


def load_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw rows of every workbook in ``folder``, decoded in parallel across files."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return read_workbooks(files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content"))
