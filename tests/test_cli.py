"""The command line runs a job over a table folder and writes it partitioned by company and year."""

from __future__ import annotations

import os
import tempfile

from balancebook.__main__ import job_names, main
from tests.conftest import tables_dir


def test_cli_writes_partitioned_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tb")
    main(["trial_balance", tables_dir("sf0.001"), out, "--first-month", "1", "--last-month", "6"])
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert any(name.startswith("company_code=") for name in os.listdir(out))
    assert {"trial_balance", "general_ledger", "journal_voucher", "export_reports"} <= set(job_names())
