"""Bulk export of every report, partitioned by company and year, with a manifest.

Each report is written once for all companies and years as Parquet
partitioned by (company_code, report_year), so one company-year is one
folder and a reader prunes to it. The manifest is computed from the written
files, so it describes exactly what a reader gets back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.scope import K, Scope
from balancebook.sources.tables import LedgerTables

def report_builders(scope: Scope = Scope()) -> dict[str, Callable[[LedgerTables], DataFrame]]:
    """The reports an export covers, each a function of the tables."""
    from balancebook.plans import balances, ledgers, partners, vouchers

    return {
        "general_ledger": lambda t: ledgers.general_ledger(t, scope),
        "bank_ledger": lambda t: ledgers.general_ledger(t, scope, bank=True),
        "vendor_ledger": lambda t: ledgers.partner_ledger(t, "vendor", scope),
        "customer_ledger": lambda t: ledgers.partner_ledger(t, "customer", scope),
        "trial_balance": lambda t: balances.trial_balance(t, scope),
        "trial_balance_detail": lambda t: balances.trial_balance_detail(t, scope),
        "bank_trial_balance": lambda t: balances.trial_balance(t, scope, bank=True),
        "vendor_balance": lambda t: partners.partner_balance(t, "vendor", scope),
        "customer_balance": lambda t: partners.partner_balance(t, "customer", scope),
        "journal_voucher": lambda t: vouchers.journal_voucher(scope.narrow(t.journal_lines)),
    }


def by_company_year(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by company and year before they are written, so that the number of files follows their size.

    Spark splits a company-year that is too large for one task and puts small ones together.
    """
    return rows.hint("rebalance", *map(F.col, K))


def company_years(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Every company-year present in any input table."""
    parts = [
        scope.narrow(tables.table(name)).select(*K)
        for name in ("journal_lines", "partner_lines", "opening_balances", "partner_openings")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def export_reports(
    tables: LedgerTables,
    out_dir: str,
    scope: Scope = Scope(),
    reports: list[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each report under ``<out_dir>/<report>/company_code=../report_year=..`` and a manifest.

    The manifest lists every (report, company-year) of the inputs: row count
    and 'written', or 0 and 'empty' when the report has no row there. It is
    written to ``<out_dir>/manifest``; the returned DataFrame holds its
    written entries.
    """
    spark = tables.spark
    builders = report_builders(scope)
    names = reports or list(builders)
    universe = company_years(tables, scope)
    entries = []
    for name in names:
        path = f"{out_dir}/{name}"
        report = builders[name](tables)
        by_company_year(report).write.mode("overwrite").partitionBy(*K).format(file_format).save(path)
        # Read back with the report's schema: a report without rows leaves no data files.
        written = spark.read.schema(report.schema).format(file_format).load(path)
        counts = written.groupBy(*K).agg(F.count(F.lit(1)).alias("row_count"))
        entry = universe.join(counts, K, "full_outer").select(
            F.lit(name).alias("report"),
            *K,
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        entries.append(entry)
    manifest = entries[0]
    for e in entries[1:]:
        manifest = manifest.unionByName(e)
    manifest = manifest.withColumn(
        "status", F.when(F.col("row_count") > 0, F.lit("written")).otherwise(F.lit("empty"))
    ).withColumn(
        "path",
        F.concat_ws("/", F.lit(out_dir), F.col("report"),
                    F.concat(F.lit("company_code="), F.col("company_code")),
                    F.concat(F.lit("report_year="), F.col("report_year").cast("string"))),
    )
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    stored = spark.read.parquet(f"{out_dir}/manifest")
    return stored.where(F.col("status") == "written").select("report", *K, "row_count")
