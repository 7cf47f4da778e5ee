"""Incremental refresh of a stored trial balance.

Only company-years whose journal or opening files changed between two
listings are recomputed (the input tables are narrowed to them with a
semi-join, which Spark turns into partition pruning on tables partitioned by
company and year). Their partitions of the stored report are overwritten;
a changed company-year that no longer has lines gets its partition emptied.
Every other partition is left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.operators.materialize import materialized
from balancebook.plans.balances import trial_balance
from balancebook.scope import K, Scope
from balancebook.sources.listings import changed_company_years
from balancebook.sources.tables import LedgerTables

# Trees whose changes invalidate a company-year's trial balance.
TRIAL_BALANCE_TREES = ["ALL_TRANSACTIONS", "INITIAL BALANCE"]

STORE_COLUMNS = [
    "row_no", "row_kind", "code", "label", "open_debit", "open_credit", "move_debit", "move_credit",
    "cum_debit", "cum_credit", "close_debit", "close_credit",
]
STORE_DDL = (
    "row_no INT, row_kind STRING, code STRING, label STRING, open_debit DECIMAL(18,2), open_credit DECIMAL(18,2), "
    "move_debit DECIMAL(18,2), move_credit DECIMAL(18,2), cum_debit DECIMAL(18,2), cum_credit DECIMAL(18,2), "
    "close_debit DECIMAL(18,2), close_credit DECIMAL(18,2), company_code STRING, report_year INT"
)


def write_trial_balance_store(tables: LedgerTables, store_path: str, scope: Scope = Scope()) -> None:
    """Write the full trial balance partitioned by company and year."""
    trial_balance(tables, scope).select(*STORE_COLUMNS, *K).write.mode("overwrite").partitionBy(*K).parquet(store_path)


def changed_targets(listings: DataFrame) -> DataFrame:
    """Company-years with a changed journal or opening input set."""
    changed = changed_company_years(listings)
    return changed.where(F.col("tree").isin(TRIAL_BALANCE_TREES) & F.col("company_code").isNotNull()).select(*K).distinct()


def narrowed_tables(tables: LedgerTables, targets: DataFrame) -> LedgerTables:
    """The tables restricted to ``targets`` by left-semi joins on company and year.

    The targets are not hinted for broadcast (their size is not checked);
    AQE broadcasts them at run time when small, and on tables partitioned by
    company and year the semi-join prunes partitions dynamically.
    """
    keys = targets
    return LedgerTables.from_frames(
        tables.spark,
        journal_lines=tables.journal_lines.join(keys, K, "left_semi"),
        opening_balances=tables.opening_balances.join(keys, K, "left_semi"),
        account_chart=tables.account_chart,
    )


def refresh_trial_balance(tables: LedgerTables, store_path: str, targets: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Recompute the trial balance of ``targets`` (K rows) and replace only their stored partitions.

    Returns the refreshed rows of the targets as stored.
    """
    spark = tables.spark
    fresh = materialized(trial_balance(narrowed_tables(tables, targets), scope).select(*STORE_COLUMNS, *K))
    # Only partitions that get rows are replaced, so one without lines any more gets a single row of nulls.
    emptied = targets.join(fresh.select(*K).distinct(), K, "left_anti")
    blank = emptied.select(*(F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in STORE_COLUMNS), *K)
    (
        fresh.unionByName(blank).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*K)
        .parquet(store_path)
    )
    return read_store(spark, store_path).join(targets, K, "left_semi").select(*K, *STORE_COLUMNS)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored trial balance, without the markers of emptied company-years."""
    return spark.read.schema(STORE_DDL).parquet(store_path).where(F.col("row_no").isNotNull())


def incremental_report_refresh(tables: LedgerTables, store_path: str, scope: Scope = Scope()) -> DataFrame:
    """Find changed company-years from the listings and refresh their stored trial balance."""
    targets = changed_targets(tables.file_listings)
    return refresh_trial_balance(tables, store_path, targets, scope)
