"""A batch of report requests delivers exactly the slices of the full reports."""

from __future__ import annotations

import pytest

from balancebook import LedgerTables, jobs
from tests.conftest import tables_dir


def test_default_batch_asks_every_report_of_every_company(spark):
    folder = tables_dir("sf0.001")
    rows = jobs.requested_reports(spark, folder).collect()
    companies = LedgerTables(spark, folder).companies.count()
    assert len(rows) == 9 * companies == len({(r.report, r.company_code) for r in rows})
    assert all(r.n_rows > 2 for r in rows if r.report == "journal_voucher" and r.document_no)
