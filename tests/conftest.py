"""Shared fixtures: a local Spark session, the test table folders and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from balancebook.session import REPORT_CONF
from balancebook.sources.tables import TABLE_NAMES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("balancebook-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
    )
    for k, v in REPORT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """Folder of one table set: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd' (nulls, repeats, repeated keys)."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"table set {name} not available")
    return path


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v.is_integer():
        return Decimal(int(v))
    return v


def rows_of(records, columns=None):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> None:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows (columns by name)."""
    rel = con.sql(sql)
    cols = rel.columns
    missing = [c for c in cols if c not in df.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    got = rows_of(df.select(*cols).collect())
    want = rows_of(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:show]
        lost = list((want - got).items())[:show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {lost}"
        )
