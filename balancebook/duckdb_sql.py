"""SQL statements of query results for DuckDB, used to test the Spark jobs.

Each ``<name>.sql`` file beside a job's module states in plain SQL what that
job returns, over views named after the input tables. Tests run both and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def duckdb_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return {name: path.read_text() for name, path in sql_files().items()}
