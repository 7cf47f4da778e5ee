"""Reading deposited extract workbooks (.xlsx) as rows of text cells.

Files come as a table of their bytes, or are listed from a folder, and are dealt
out over the tasks. Each task decodes its files with the standard library's zip
and XML readers, one file at a time, and gives one row per spreadsheet row of
the first worksheet, with every cell as text. Typing the cells is left to
``ingest.conformed``. A file that cannot be decoded gives one row that says so
instead, and a file without one of the expected headers one row for each, so
that both can be reported; neither stops the other files.
"""

from __future__ import annotations

import io
import re
import struct
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.sources.scans import JOURNAL_LINE_COLUMNS

# Extract headers as they appear on the first row of a journal workbook, and the column each feeds.
JOURNAL_HEADERS = {
    "Company Code": "company_code",
    "Company code Name": "company_name",
    "Fiscal Year": "fiscal_year",
    "G/L Account": "group_account",
    "G/L Acct Long Text": "group_account_name",
    "Alternative Account No.": "account",
    "Posting Date": "posting_date",
    "Document Number": "document_no",
    "Amount in local currency": "amount",
    "Text": "text",
    "Reference": "reference",
    "Document Type": "doc_type",
    "Offsetting acct no.": "offset_account",
    "Désignation": "doc_type_name",
    "Entry Date": "entry_date",
    "Time of Entry": "entry_time",
    "User ID": "user_id",
}

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# What the readers raise for files that are broken off, damaged, locked or no workbook.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, EOFError, OSError,
    LookupError, ValueError, AttributeError, TypeError, RuntimeError,
)

CELL_SCHEMA = "file_id bigint, source_file string, source_row int, status string, missing string, " + ", ".join(
    f"{c} string" for c in JOURNAL_LINE_COLUMNS
)


def _column_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    """The first worksheet in the workbook's own order, chart sheets left out."""
    rels = {r.get("Id"): r for r in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship")}
    for sheet in ET.fromstring(zf.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
        rel = rels[sheet.get(f"{_DOC_REL}id")]
        if rel.get("Type").endswith("worksheet"):
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise KeyError("no worksheet")


def _text(holder: ET.Element) -> str:
    """Text of a string item, plain or in formatted runs; reading aids for Asian scripts are no part of it."""
    parts = [t.text or "" for run in holder for t in ([run] if run.tag == f"{_MAIN}t" else run.findall(f"{_MAIN}t") if run.tag == f"{_MAIN}r" else [])]
    # Characters that XML cannot hold are stored as _x001F_.
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(parts))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]


def number_text(stored: str) -> str:
    """The shortest plain decimal that denotes the same 64-bit float: '47721.800000000003' gives '47721.8'."""
    text = format(Decimal(repr(float(stored))), "f")
    return text.removesuffix(".0")


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _text(inline) or None if inline is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None or not value.text:
        return None
    if kind == "s":
        return shared[int(value.text)] or None
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return number_text(value.text) if kind == "n" else value.text


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) of the first worksheet; empty cells are left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            number = 0
            for _, elem in ET.iterparse(sheet):
                if elem.tag == f"{_MAIN}row":
                    number = int(elem.get("r", number + 1))
                    cells, column = {}, -1
                    for cell in elem.iter(f"{_MAIN}c"):
                        ref = cell.get("r")
                        column = _column_index(ref) if ref else column + 1
                        text = _cell_text(cell, shared)
                        if text is not None:
                            cells[column] = text
                    yield number, cells
                    elem.clear()


def decode_workbook(content: bytes | None) -> list[dict]:
    """Rows of one journal workbook by journal column, below the headers in sheet row 1.

    Rows without a value in any journal column are left out. A row with status
    ``missing_column`` stands for each absent header, and a single row with
    status ``unreadable`` for a file that cannot be decoded.
    """
    try:
        rows = dict(sheet_rows(content or b""))
    except UNREADABLE:
        return [{"status": "unreadable"}]
    columns: dict[str, int] = {}
    for i, text in sorted(rows.pop(1, {}).items()):
        columns.setdefault(JOURNAL_HEADERS.get(text.strip()), i)
    columns.pop(None, None)
    out: list[dict] = [{"status": "missing_column", "missing": c} for c in JOURNAL_LINE_COLUMNS if c not in columns]
    for number, cells in rows.items():
        record = {name: cells[i] for name, i in columns.items() if i in cells}
        if record:
            out.append({"status": "ok", "source_row": number, **record})
    return out


def workbook_cells(files: DataFrame) -> DataFrame:
    """All rows of the workbooks in ``files`` (file_id, path, content), with their status.

    ``status`` is 'ok' for spreadsheet rows, else 'unreadable' or 'missing_column' (named in ``missing``).
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_id", "source_file", "source_row", "status", "missing", *JOURNAL_LINE_COLUMNS]
        for batch in batches:
            for file_id, path, content in batch.itertuples(index=False):
                rows = pd.DataFrame.from_records(decode_workbook(content), columns=columns)
                rows["file_id"], rows["source_file"] = file_id, path
                yield rows.astype({c: "object" for c in columns[1:]} | {"source_row": "Int32"})

    # Decoding takes far longer than moving the files, so they are dealt out evenly.
    return files.select("file_id", "path", "content").repartition("file_id").mapInPandas(decode, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """``workbook_cells`` of every workbook below the folder ``root``.

    ``source_file`` is the path relative to ``root`` (``<tree>/<company>/<year>/<file>``).
    """
    prefix = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    at = F.locate(prefix, "path")
    path = F.when(at > 0, F.substring("path", at + len(prefix), F.length("path"))).otherwise(F.col("path"))
    return workbook_cells(files.select(F.xxhash64("path").alias("file_id"), path.alias("path"), "content"))


def journal_cells(cells: DataFrame) -> DataFrame:
    """The spreadsheet rows of decoded workbooks."""
    return cells.where(F.col("status") == "ok").select("file_id", "source_file", "source_row", *JOURNAL_LINE_COLUMNS)


def workbook_problems(cells: DataFrame) -> DataFrame:
    """Unreadable workbooks, and workbooks that lack one of the journal's columns (one row for each)."""
    return cells.where(F.col("status") != "ok").select("file_id", "source_file", F.col("status").alias("issue"), F.col("missing").alias("column"))


def raw_rows(cells: DataFrame) -> DataFrame:
    """Decoded rows in the shape of ``raw_journal_rows``, with a stable ``raw_id``."""
    return journal_cells(cells).select(
        F.xxhash64("source_file", "source_row").alias("raw_id"), "source_file", "source_row", *JOURNAL_LINE_COLUMNS
    )
