"""Reports as workbooks: read back cell by cell and compared with the report's rows."""

from __future__ import annotations

import io
import tempfile
import zipfile
import zlib
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from balancebook.operators.ordering import positions_by_sort
from balancebook.sources.workbooks import sheet_rows


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def as_cell(value) -> str | None:
    """What a worksheet shows for a report value, as text."""
    if value is None or value == "":
        return None
    if isinstance(value, date):
        return str((value - date(1899, 12, 30)).days)
    if isinstance(value, (int, Decimal)):
        return format(Decimal(repr(float(value))), "f").removesuffix(".0")
    return value


def sheet(content: bytes, width: int) -> list[tuple]:
    rows = dict(sheet_rows(content))
    assert list(rows) == list(range(1, len(rows) + 1))
    return [tuple(cells.get(i) for i in range(width)) for cells in rows.values()]


def test_positions_by_sort_number_groups_across_files(spark):
    rows = [(k, v) for k in ("a", "b", None) for v in range(400)] + [("a", None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folder = new_folder()
        placed = positions_by_sort(df, ["k"], ["v"], folder)
        assert len(list(Path(folder).glob("*.parquet"))) > 3
        got = {(r.k, r.v): r.position for r in placed.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {(k, v): v + 1 for k in ("a", "b", None) for v in range(400)} | {("a", None): 401}
