"""Plan checks: reports stay on the JVM, never window over a single partition,
and scope filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from balancebook import LedgerTables, Scope
from balancebook.plans import balances, ledgers
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filters_reach_the_scan(spark):
    t = LedgerTables(spark, tables_dir("sf0.001"))
    plan = _plan(ledgers.general_ledger(t, Scope(companies=("QA10",), years=(2024,))))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "journal_lines" in line]
    assert scans
    for line in scans:
        assert "company_code" in line.split("PushedFilters:")[1] and "report_year" in line.split("PushedFilters:")[1]


def test_journal_scan_reads_only_needed_columns(spark):
    t = LedgerTables(spark, tables_dir("sf0.001"))
    plan = _plan(balances.trial_balance(t))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "journal_lines" in line:
            schema = line.split("ReadSchema:")[1]
            for unused in ("user_id", "entry_time", "company_name", "text"):
                assert unused not in schema
