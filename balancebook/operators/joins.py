"""Joins between journal lines and the master data of the opening files.

Dimensions derived from the opening files are broadcast only when the
source table's row count is within ``LedgerTables.broadcast_max_rows``;
otherwise Spark shuffles both sides on the join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.columns import account_class, account_prefix
from balancebook.operators.aggregates import dedupe_keep_first
from balancebook.scope import K, UNMAPPED_ACCOUNT
from balancebook.sources.tables import LedgerTables


def active_k(lines: DataFrame) -> DataFrame:
    """Company-years with at least one line (a small, partially aggregated distinct)."""
    return lines.select(*K).distinct()


def spine_accounts(gl_opening: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct opening-file accounts (unmapped bucket excluded) of the company-years having lines."""
    accounts = gl_opening.where(F.col("account") != UNMAPPED_ACCOUNT).select(*K, "account").distinct()
    return accounts.join(active_k(lines), K, "left_semi")


def join_account_spine(gl_opening: DataFrame, lines: DataFrame) -> DataFrame:
    """Every spine account with its clean-line count, 0 when inactive."""
    counts = lines.groupBy(*K, "account").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        spine_accounts(gl_opening, lines)
        .join(counts, [*K, "account"], "left")
        .select(*K, "account", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"))
    )


def pair_spine(gl_opening: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (account, group account) pairs of the openings of company-years having lines."""
    return gl_opening.select(*K, "account", "group_account").distinct().join(active_k(lines), K, "left_semi")


def join_account_pairs(gl_opening: DataFrame, lines: DataFrame) -> DataFrame:
    """Every opening pair with its count of lines on the same (account, group account), null matching null."""
    pairs = pair_spine(gl_opening, lines)
    counts = lines.groupBy(*K, "account", "group_account").agg(F.count(F.lit(1)).alias("n_lines"))
    return null_safe_left(pairs, counts, [*K, "account"], ["group_account"]).select(
        *K, "account", "group_account", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
    )


def null_safe_left(left: DataFrame, right: DataFrame, keys: list[str], nullable_keys: list[str]) -> DataFrame:
    """Left join on ``keys`` (plain equality) and ``nullable_keys`` (null matches null)."""
    renamed = right
    for c in keys + nullable_keys:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in keys:
        e = left[c] == renamed[f"__r_{c}"]
        cond = e if cond is None else cond & e
    for c in nullable_keys:
        e = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{c}" for c in keys + nullable_keys])


def counterparty_lookup(gl_opening: DataFrame) -> DataFrame:
    """Group account to its first opening row: name, statutory account and statutory name."""
    first = dedupe_keep_first(gl_opening)
    return first.where(F.col("group_account").isNotNull()).select(
        *K,
        F.col("group_account").alias("offset_account"),
        F.col("group_account_name").alias("counter_group_name"),
        F.col("account").alias("counter_account"),
        F.col("account_name").alias("counter_account_name"),
    )


def enrich_counterparty(lines: DataFrame, gl_opening: DataFrame, tables: LedgerTables | None = None) -> DataFrame:
    """Add the offsetting group account's name, statutory account and statutory name.

    The lookup is deduplicated to one row per group account first, so the
    left join never multiplies lines; no match leaves the three columns null.
    """
    lookup = counterparty_lookup(gl_opening)
    if tables is not None:
        lookup = tables.dim(lookup, "opening_balances")
    return lines.join(lookup, [*K, "offset_account"], "left")


def restrict_to_accounts(df: DataFrame, account_set: DataFrame, tables: LedgerTables | None = None) -> DataFrame:
    """Rows whose account is in ``account_set`` (exact text), as a left-semi join."""
    codes = account_set.select("account").distinct()
    if tables is not None:
        codes = tables.dim(codes, "bank_codes")
    return df.join(codes, "account", "left_semi")


def join_active_partners(spine: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """Spine partners with at least one line, with their line count."""
    counts = partner_lines.groupBy("partner_type", *K, "partner").agg(F.count(F.lit(1)).alias("n_lines"))
    return spine.select("partner_type", *K, "partner").join(counts, ["partner_type", *K, "partner"], "inner")


def label_prefixes(spine: DataFrame, chart: DataFrame, tables: LedgerTables | None = None) -> DataFrame:
    """'<code>-<chart name>' for each class (level 1) and 2-character prefix (level 2) of the spine."""
    levels = spine.select(*K, F.lit(1).alias("level"), account_class(F.col("account")).alias("code")).unionByName(
        spine.select(*K, F.lit(2).alias("level"), account_prefix(F.col("account")).alias("code"))
    ).distinct()
    names = chart if tables is None else tables.dim(chart, "account_chart")
    return levels.join(names, "code", "left").select(
        *K, "level", "code", F.concat(F.col("code"), F.lit("-"), F.coalesce(F.col("name"), F.lit(""))).alias("label")
    )


def lookup_company(journal_lines: DataFrame, companies: DataFrame, tables: LedgerTables | None = None) -> DataFrame:
    """Name of each company code found on lines, from the company list, else 'Unknown'."""
    codes = journal_lines.where(F.col("company_code").isNotNull()).select("company_code").distinct()
    names = companies.select("company_code", "company_name")
    if tables is not None:
        names = tables.dim(names, "companies")
    return codes.join(names, "company_code", "left").select(
        "company_code", F.coalesce(F.col("company_name"), F.lit("Unknown")).alias("company_name")
    )

