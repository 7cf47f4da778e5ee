"""Taking deposited workbooks into the journal, and the trial balances that they change.

Deposited lines stand in a landed table of their own beside the journal, so taking
in a few workbooks never rewrites it; ``with_deposits`` reads both as one journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.operators.materialize import materialized
from balancebook.plans.refresh import refresh_trial_balance
from balancebook.scope import K, Scope
from balancebook.sources.ingest import append_new, read_landed, split_misfiled, write_landing
from balancebook.sources.tables import LedgerTables
from balancebook.sources.workbooks import CELL_SCHEMA, raw_rows, workbook_cells, workbook_problems

# Deposited lines are numbered from here, so that no line of the journal has the same number.
FIRST_DEPOSITED_LINE = 1 << 62


def with_deposits(tables: LedgerTables, folder: str) -> LedgerTables:
    """The tables with the deposited lines in ``folder`` added to the journal."""
    landed = read_landed(tables.spark, f"{folder}/journal_lines").withColumn("line_seq", F.col("line_seq") + F.lit(FIRST_DEPOSITED_LINE))
    return tables.replaced(journal_lines=tables.journal_lines.unionByName(landed.select(*tables.journal_lines.columns)))


def decoded_once(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """The cells of the workbooks, written to the new folder ``path`` and read back."""
    workbook_cells(files).write.parquet(path)
    return spark.read.schema(CELL_SCHEMA).parquet(path)


def post_deposits(tables: LedgerTables, folder: str, store_path: str, cells: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Add decoded workbooks to the journal and rebuild the trial balance of each company-year that they touch.

    Below ``folder``: ``journal_lines`` (the deposited lines), ``quarantine`` (rows
    of another company than their folder's) and ``problems`` (unreadable workbooks
    and missing columns). A workbook that was taken in before adds nothing again,
    but the trial balances of its company-years are rebuilt, so a run that stopped
    halfway is completed by repeating it. Other company-years keep their stored
    trial balance. Returns the rebuilt rows.
    """
    rows = raw_rows(cells)
    kept, _ = split_misfiled(rows)
    touched = materialized(kept.where(F.col("report_year").isNotNull()).select(*K).distinct())
    write_landing(rows, f"{folder}/journal_lines", f"{folder}/quarantine")
    append_new(workbook_problems(cells), f"{folder}/problems", ["file_id", "source_file"])
    return refresh_trial_balance(with_deposits(tables, folder), store_path, touched, scope)
