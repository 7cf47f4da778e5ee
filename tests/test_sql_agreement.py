"""Every job with a DuckDB statement of its result agrees with it, on the regular
tables and on the odd ones (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from balancebook import jobs
from balancebook.duckdb_sql import duckdb_queries
from tests.conftest import assert_same_rows, duck_views, tables_dir

QUERIES = duckdb_queries()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, name, table_set):
    folder = tables_dir(table_set)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck_views(folder), QUERIES[name])
