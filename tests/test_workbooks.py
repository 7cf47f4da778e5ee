"""Workbook decoding: hand-built .xlsx files (made up for the test) read back as text cells."""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from balancebook import LedgerTables, jobs
from balancebook.plans import balances
from balancebook.sources import deposits, ingest
from balancebook.sources.workbooks import (
    JOURNAL_HEADERS,
    decode_workbook,
    journal_cells,
    raw_rows,
    read_workbooks,
    workbook_cells,
    workbook_problems,
)
from tests.conftest import tables_dir
from tests.golden import tables

HEADERS = list(JOURNAL_HEADERS)


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build_workbook(rows: list[list]) -> bytes:
    """A minimal workbook: shared strings for the header, inline strings, numbers, an error cell, gaps."""
    shared = [h for h in rows[0]]
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{_col(c)}{r}"
            if value is None:
                continue
            if r == 1:
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            elif value == "#ERR":
                cells.append(f'<c r="{ref}" t="e"><v>#N/A</v></c>')
            elif isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = tempfile.SpooledTemporaryFile()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    buf.seek(0)
    return buf.read()


def _line(company, account, posting, amount, text):
    values = {h: None for h in HEADERS}
    values.update({"Company Code": company, "Alternative Account No.": account, "Posting Date": posting,
                   "Amount in local currency": amount, "Text": text, "Fiscal Year": 2024, "Document Number": "D1"})
    return [values[h] for h in HEADERS]


def test_decode_handles_types_gaps_and_errors():
    content = build_workbook([
        HEADERS, _line("C01", 411100, 45359, 47721.800000000003, " Loyer – mars "), _line("C01", "#ERR", "5/1/2024", 1e-7, None),
        [None] * 17, _line("C01", "0411100", None, 1e16, "_x0041_"),
    ])
    rows = decode_workbook(content)
    assert [r["source_row"] for r in rows] == [2, 3, 5]
    assert (rows[0]["account"], rows[0]["posting_date"], rows[0]["amount"], rows[0]["text"]) == ("411100", "45359", "47721.8", " Loyer – mars ")
    assert (rows[1]["account"], rows[1]["amount"]) == ("#N/A", "0.0000001") and "text" not in rows[1]
    assert (rows[2]["account"], rows[2]["amount"], rows[2]["text"]) == ("0411100", "10000000000000000", "A")


def test_headers_in_any_order_and_absent_ones():
    headers = [h for h in reversed(HEADERS) if h != "Reference"]
    rows = decode_workbook(build_workbook([[*headers, "Devise"], [*headers, "XOF"], [*[None] * 16, "XOF"]]))
    assert rows[0] == {"status": "missing_column", "missing": "reference"}
    assert rows[1] == {"status": "ok", "source_row": 2, **{JOURNAL_HEADERS[h]: h for h in headers}}
    assert len(rows) == 2


def test_broken_files_are_listed_and_stop_nothing(spark):
    good = build_workbook([HEADERS, _line("C01", 411100, 45359, 1, "a")])
    # Made-up broken deposits: no file at all, a lock file, a web page, an archive, and workbooks cut off or damaged.
    damaged = bytearray(good)
    damaged[len(good) // 2 : len(good) // 2 + 40] = b"\x00" * 40
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("readme.txt", "hello")
    broken = [None, b"", b"\x05user", b"<html></html>", archive.getvalue(), good[:-30], good[: len(good) // 2], bytes(damaged)]
    files = [(0, "D/C01/2024/good.xlsx", good)] + [(i, f"D/C01/2024/{i}.xlsx", b) for i, b in enumerate(broken, 1)]
    cells = workbook_cells(spark.createDataFrame(files, "file_id long, path string, content binary"))
    assert [(r.file_id, r.source_row, r.text) for r in journal_cells(cells).collect()] == [(0, 2, "a")]
    assert sorted((r.file_id, r.issue) for r in workbook_problems(cells).collect()) == [(i, "unreadable") for i in range(1, 9)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_deposits_are_read_whole(spark, table_set):
    folder = tables_dir(table_set)
    files = {r.file_id: bytes(r.content) for r in LedgerTables(spark, folder).workbook_files.collect()}
    rows = jobs.ingest_workbooks(spark, folder).collect()
    assert {r.file_id for r in rows} <= set(files) and len({(r.file_id, r.source_row) for r in rows}) == len(rows)
    for r in rows:
        assert any(v is not None for v in r[3:]) and r.source_row > 1
        if r.amount and re.fullmatch(r"-?[\d.]+", r.amount):
            assert len(r.amount.partition(".")[2]) <= 3


def test_read_workbooks_then_land(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "NEW_EXTRACTS", "C01", "2024")
    os.makedirs(folder)
    with open(os.path.join(folder, "upload_a.xlsx"), "wb") as f:
        f.write(build_workbook([HEADERS, _line("C01", 411100, 45359, 12.995, "a"), _line("C02", 521001, "2024-03-01", -7, "b")]))
    with open(os.path.join(folder, "corrupt_b.xlsx"), "wb") as f:
        f.write(b"PK\x03\x04 truncated upload")  # made-up corrupt upload
    cells = read_workbooks(spark, root)
    status = {r.source_file: r.status for r in cells.where("status != 'ok'").collect()}
    assert status == {"NEW_EXTRACTS/C01/2024/corrupt_b.xlsx": "unreadable"}
    raw = raw_rows(cells)
    landed = ingest.landed_rows(raw).collect()
    assert len(landed) == 1
    row = landed[0]
    assert (row.company_code, row.report_year, row.account, str(row.posting_date), str(row.amount)) == (
        "C01", 2024, "411100", "2024-03-08", "13.00")
    _, misfiled = ingest.split_misfiled(raw)
    assert misfiled.select(F.col("company_code")).collect()[0][0] == "C02"


def test_deposits_enter_the_journal_once(spark):
    base = tables(spark)
    rows = [_line("C01", "411101", "2024-03-05", 250, "sale"), _line("C01", "411101", "2024-03-05", 250, "sale"),
            _line("C01", "411101", "2023-03-05", 9, "another year"), _line("C02", "411101", "2024-03-05", 7, "another company")]
    files = spark.createDataFrame(
        [(1, "DEPOSITS/C01/2024/a.xlsx", bytearray(build_workbook([HEADERS, *rows]))), (2, "DEPOSITS/C01/2024/b.xlsx", bytearray(b"broken"))],
        "file_id bigint, path string, content binary")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cells = workbook_cells(files)
    before = {r.code: r for r in balances.trial_balance(base).where("row_kind = 'account'").collect()}
    for _ in range(2):  # a repeated run adds nothing
        found = deposits.post_deposits(base, folder, f"{folder}/store", cells).where("row_kind = 'account'").collect()
        after = {r.code: r for r in found}
        assert after.keys() == before.keys() and len(found) == len(after)
        assert {c: r.move_debit - before[c].move_debit for c, r in after.items() if r != before[c]} == {"411101": 500}
    assert [r.text for r in spark.read.parquet(f"{folder}/quarantine").collect()] == ["another company"]
    assert [(r.source_file, r.issue) for r in spark.read.parquet(f"{folder}/problems").collect()] == [("DEPOSITS/C01/2024/b.xlsx", "unreadable")]
    assert deposits.with_deposits(base, folder).journal_lines.count() == base.journal_lines.count() + 3


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_posted_balances_are_those_of_both_journals(spark, table_set):
    folder = tables_dir(table_set)
    posted = jobs.post_deposits(spark, folder)
    t = LedgerTables(spark, folder)
    lines = ingest.landed_rows(raw_rows(workbook_cells(t.workbook_files)))
    both = t.replaced(journal_lines=t.journal_lines.unionByName(lines))
    want = balances.trial_balance(both).join(lines.select("company_code", "report_year").distinct(), ["company_code", "report_year"], "left_semi")
    assert sorted(map(str, posted.collect())) == sorted(map(str, want.select(*posted.columns).collect()))
    assert posted.count() > 0
