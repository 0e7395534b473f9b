"""Distributed reading of staff workbooks (``.xlsx``) into landed cells.

Spark has no Excel source, so workbooks are read as binary files and each
one is decoded on an executor inside ``mapInPandas`` with ``zipfile`` and
``xml.etree``. Only the first sheet is read; its first row is the header.
Cells come out as text, exactly like the landed ``sheet_rows`` table, and
are typed later by the workbook ingest. Date-formatted cells are written as
ISO dates in the workbook's date system (1900 or 1904).

A workbook cannot be split, so parallelism comes from the number of files.
A file that cannot be decoded fails the job, naming the file, unless
``on_corrupt="quarantine"``, in which case it yields one file record with
the error and no cells.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.config import SHEET_KEY_HEADERS, SHEET_METRIC_HEADERS

HEADER_COLUMNS: dict[str, str] = {**SHEET_KEY_HEADERS, **SHEET_METRIC_HEADERS}
CELL_COLUMNS: tuple[str, ...] = tuple(HEADER_COLUMNS.values())

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in CELL_COLUMNS],
        T.StructField("date_system", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
# A sheet has at most 2**20 rows.
_SHEET_ROW_BITS = 20
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))
_COLUMN = re.compile(r"^([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COLUMN.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """All text of a string item, skipping phonetic runs."""
    parts = []
    for el in node.iter():
        if el.tag.endswith("}rPh"):
            continue
        if el.tag.endswith("}t") and el.text:
            parts.append(el.text)
    return "".join(parts)


def _is_date_code(code: str) -> bool:
    bare = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in bare for ch in "dmyhs")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indices of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(nf.get("numFmtId")): nf.get("formatCode", "")
        for nf in root.findall("m:numFmts/m:numFmt", _NS)
    }
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
            out.add(i)
    return out


def _serial_text(value: str, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=float(value))
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    if moment.time() == dt.time(0):
        return moment.date().isoformat()
    return moment.isoformat(sep=" ")


def decode_workbook(content: bytes) -> tuple[dict, list[tuple[int, dict[str, str | None]]]]:
    """File metadata and (sheet row, header -> text) pairs of the first sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheets = book.findall("m:sheets/m:sheet", _NS)
    names = [s.get("name") for s in sheets]
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL)}
    meta = {"date_system": "1904" if date1904 else "1900", "sheet_names": names, "headers": []}
    if not sheets:
        return meta, []
    target = targets[sheets[0].get(f"{{{_REL_NS}}}id")]
    target = target.lstrip("/")
    sheet_path = target if target.startswith("xl/") else f"xl/{target}"
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
    date_styles = _date_styles(zf)
    sheet = ET.fromstring(zf.read(sheet_path))
    rows = []
    number = 0
    for row in sheet.findall("m:sheetData/m:row", _NS):
        # Rows and cells may leave out their position; they then follow the one before.
        number = int(row.get("r") or number + 1)
        values: dict[int, str | None] = {}
        col = -1
        for c in row.findall("m:c", _NS):
            col = _column_index(c.get("r")) if c.get("r") else col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                values[col] = _text(node) if node is not None else None
            elif v is None or v.text is None:
                values[col] = None
            elif kind == "s":
                values[col] = shared[int(v.text)]
            elif kind == "b":
                values[col] = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "n" and int(c.get("s", "0")) in date_styles:
                values[col] = _serial_text(v.text, date1904)
            else:
                values[col] = v.text
        rows.append((number, values))
    if not rows:
        return meta, []
    header_row = rows[0][1]
    width = max(header_row) + 1 if header_row else 0
    headers = [header_row.get(i) for i in range(width)]
    meta["headers"] = [h for h in headers if h is not None]
    out = []
    for number, values in rows[1:]:
        out.append((number, {h: values.get(i) for i, h in enumerate(headers) if h is not None}))
    return meta, out


def _frame(records: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame({n: pd.Series([rec.get(n) for rec in records], dtype=object) for n in RECORD_SCHEMA.fieldNames()})
    frame["sheet_row"] = pd.array([rec.get("sheet_row") for rec in records], dtype="Int32")
    return frame


def _decoder(on_corrupt: str):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                file = {"file_path": path, "record": "file"}
                try:
                    meta, rows = decode_workbook(bytes(content))
                except Exception as err:
                    if on_corrupt != "quarantine":
                        raise ValueError(f"cannot read workbook {path}: {err}") from err
                    yield _frame([{**file, "error": f"{type(err).__name__}: {err}"}])
                    continue
                row = {"file_path": path, "record": "row", "date_system": meta["date_system"]}
                cells = [
                    {**row, "sheet_row": number, **{column: found.get(header) for header, column in HEADER_COLUMNS.items()}}
                    for number, found in rows
                ]
                yield _frame([{**file, **meta}, *cells])

    return decode


def read_workbook_records(spark: SparkSession, path: str, on_corrupt: str = "fail") -> DataFrame:
    """File and row records of every ``.xlsx`` under ``path``.

    ``file_no`` counts the files in the order of their paths. It comes from the list of
    files alone, which planning the scan holds in memory too, so it is broadcast.
    """
    if on_corrupt not in ("fail", "quarantine"):
        raise ValueError("on_corrupt must be 'fail' or 'quarantine'")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    order = files.select(F.col("path").alias("file_path"), F.row_number().over(Window.orderBy("path")).cast("long").alias("file_no"))
    return files.select("path", "content").mapInPandas(_decoder(on_corrupt), RECORD_SCHEMA).join(F.broadcast(order), "file_path")


def workbook_cells(records: DataFrame) -> DataFrame:
    """Landed cells, one row per sheet row: file_path, sheet_row and the eleven text columns."""
    return records.filter(F.col("record") == "row").select("file_path", "sheet_row", *CELL_COLUMNS)


def workbook_files(records: DataFrame) -> DataFrame:
    """One row per file: date system, headers, sheet names and any decoding error."""
    return records.filter(F.col("record") == "file").select(
        "file_path", "date_system", "headers", "sheet_names", "error"
    )


def landed_rows(records: DataFrame, squad: str | None = None) -> DataFrame:
    """Workbook records in the landed layout: ids, upload info and text cells.

    ``row_id`` ascends with the file and, within it, the sheet row, so the lowest one is
    the first row. ``upload_id`` is a hash of the file path.
    """
    return records.filter(F.col("record") == "row").select(
        (F.shiftleft("file_no", _SHEET_ROW_BITS) + F.col("sheet_row") - 1).alias("row_id"),
        F.xxhash64("file_path").alias("upload_id"),
        "sheet_row",
        *CELL_COLUMNS,
        F.lit(squad).cast("string").alias("squad"),
        "date_system",
    )
