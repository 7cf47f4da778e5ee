"""Clean scans of the input tables, as every report consumes them.

Each scan is a single projection plus filter over one table, so Catalyst
pushes the filters and the column list down to the Parquet reader.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.columns import (
    zero,
    empty_to_null,
    folder_company,
    money,
    not_available_to_empty,
    trim_all,
    whole_units,
)
from balancebook.scope import K, UNMAPPED_ACCOUNT, Scope


def in_period(scope: Scope) -> F.Column:
    """Posting date in the scope's months of the report year; with given years also fixed bounds, which reach the files."""
    d = F.col("posting_date")
    inside = d.between(scope.start(F.col("report_year")), scope.end(F.col("report_year")))
    if scope.years:
        inside = inside & d.between(F.lit(date(min(scope.years), scope.first_month, 1)), F.lit(date(max(scope.years), 12, 31)))
    return inside


def filed_under_own_company() -> F.Column:
    return F.col("company_code") == folder_company(F.col("source_file"))


# The 17 columns of a journal extract, in the order they are declared.
JOURNAL_LINE_COLUMNS = [
    "company_code", "company_name", "fiscal_year", "group_account", "group_account_name", "account",
    "posting_date", "document_no", "amount", "text", "reference", "doc_type", "offset_account",
    "doc_type_name", "entry_date", "entry_time", "user_id",
]


def select_columns(df: DataFrame, columns: list[str] = JOURNAL_LINE_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the declared columns (plus ``keep``); a missing declared column is an error, not a null column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*keep, *columns)


def scan_gl_postings(journal_lines: DataFrame, scope: Scope = Scope(), extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """General journal lines that reach the general reports.

    Kept: the company cell equals the company folder, the posting date lies in
    the scope's months of the folder year, and the statutory account is set.
    Amounts are whole units (null as 0, truncated toward zero); '' texts and
    references become null; the '#N/A' type name becomes ''. ``extra_columns``
    are passed through as stored (for printed reports).
    """
    jl = scope.narrow(journal_lines)
    return jl.where(filed_under_own_company() & in_period(scope) & F.col("account").isNotNull()).select(
        "company_code",
        "report_year",
        "line_seq",
        "account",
        "group_account",
        "posting_date",
        "document_no",
        whole_units(F.col("amount")).alias("amount"),
        empty_to_null(F.col("text")).alias("text"),
        empty_to_null(F.col("reference")).alias("reference"),
        "doc_type",
        not_available_to_empty(F.col("doc_type_name")).alias("doc_type_name"),
        "offset_account",
        *extra_columns,
    )


def scan_partner_postings(
    partner_lines: DataFrame, scope: Scope = Scope(), partner_type: str | None = None, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Vendor and customer lines of the scope; partner set, amounts keep their cents.

    ``extra_columns`` are passed through as stored (for printed reports)."""
    pl = scope.narrow(partner_lines)
    if partner_type is not None:
        pl = pl.where(F.col("partner_type") == partner_type)
    return pl.where(filed_under_own_company() & in_period(scope) & F.col("partner").isNotNull()).select(
        "partner_type",
        "company_code",
        "report_year",
        "line_seq",
        F.col("partner").cast("string").alias("partner"),
        "partner_name",
        "account",
        "posting_date",
        "document_no",
        money(F.coalesce(F.col("amount"), zero())).alias("amount"),
        empty_to_null(F.col("text")).alias("text"),
        empty_to_null(F.col("reference")).alias("reference"),
        "offset_account_name",
        *extra_columns,
    )


def scan_gl_opening(opening_balances: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Opening rows with null sides as 0 and a null account as the unmapped bucket."""
    ob = scope.narrow(opening_balances)
    return ob.select(
        "company_code",
        "report_year",
        "line_seq",
        "group_account",
        "group_account_name",
        F.coalesce(F.col("account"), F.lit(UNMAPPED_ACCOUNT)).alias("account"),
        "account_name",
        money(F.coalesce(F.col("debit"), zero())).alias("debit"),
        money(F.coalesce(F.col("credit"), zero())).alias("credit"),
    )


def scan_partner_opening(partner_openings: DataFrame, scope: Scope = Scope(), partner_type: str | None = None) -> DataFrame:
    """Partner opening rows, repeats kept, with a null total as 0."""
    po = scope.narrow(partner_openings)
    if partner_type is not None:
        po = po.where(F.col("partner_type") == partner_type)
    return po.select(
        "partner_type",
        "company_code",
        "report_year",
        F.col("partner").cast("string").alias("partner"),
        "partner_name",
        money(F.coalesce(F.col("total"), zero())).alias("total"),
    )


def scan_chart_of_accounts(account_chart: DataFrame) -> DataFrame:
    """Code to name, codes compared as exact text; the latest row of a repeated code wins, null name included."""
    return (
        account_chart.where(F.col("code").isNotNull())
        .groupBy(F.col("code").cast("string").alias("code"))
        .agg(F.max_by(F.col("name"), F.col("line_seq")).alias("name"))
    )


def scan_account_set(bank_codes: DataFrame) -> DataFrame:
    """Distinct trimmed codes of a one-code-per-line list, blank lines dropped."""
    trimmed = bank_codes.select(trim_all(F.col("account")).alias("account"))
    return trimmed.where(F.col("account") != "").distinct()
