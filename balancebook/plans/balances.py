"""Trial balances: per-account measures with prefix, class, section and total rows.

Plan shape: one partially aggregated pass over the clean lines gives movement
sums per (company, year, account); a join with the opening per account gives
the eight measures; one grouping-sets aggregate gives the prefix and class
rollups, one conditional aggregate the three section rows. Only aggregated
rows (one per account at most) reach the joins and the final ordering window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.columns import account_class, account_prefix, money
from balancebook.operators.aggregates import (
    MEASURES,
    opening_by_account,
    opening_by_pair,
    period_movements,
    prefix_rollup,
    section_totals,
    with_closing,
    movement_sums,
)
from balancebook.operators.joins import active_k, restrict_to_accounts
from balancebook.scope import K, UNMAPPED_ACCOUNT, Scope
from balancebook.sources.scans import (
    scan_account_set,
    scan_chart_of_accounts,
    scan_gl_opening,
    scan_gl_postings,
)
from balancebook.sources.tables import LedgerTables


@dataclass
class GeneralInputs:
    """Clean lines and opening rows of a general report, optionally bank accounts only."""

    lines: DataFrame
    opening: DataFrame


def general_inputs(
    tables: LedgerTables, scope: Scope, bank: bool = False, extra_columns: tuple[str, ...] = ()
) -> GeneralInputs:
    lines = scan_gl_postings(tables.journal_lines, scope, extra_columns)
    opening = scan_gl_opening(tables.opening_balances, scope)
    if bank:
        bank_set = scan_account_set(tables.bank_codes)
        lines = restrict_to_accounts(lines, bank_set, tables)
        opening = restrict_to_accounts(opening, bank_set, tables)
    return GeneralInputs(lines, opening)


def with_lines_in_k(opening: DataFrame, movements: DataFrame, keys: list[str], nullable: list[str] | None = None) -> DataFrame:
    """Opening rows joined to their movements, kept only in company-years having any line.

    A full outer join keeps movements of accounts without an opening long
    enough to mark their company-year as active (a window per company-year
    over per-account rows, so the lines are read once); such rows are then
    dropped, as are company-years without lines.
    """
    marked_open = opening.withColumn("__open", F.lit(True))
    marked_moves = movements.withColumn("__moved", F.lit(True))
    if nullable:
        joined = full_outer_null_safe(marked_open, marked_moves, keys, nullable)
    else:
        joined = marked_open.join(marked_moves, keys, "full_outer")
    has_lines = F.max(F.coalesce(F.col("__moved"), F.lit(False))).over(Window.partitionBy(*K))
    active = joined.withColumn("__active", has_lines)
    return active.where(F.col("__open").isNotNull() & F.col("__active")).drop("__open", "__moved", "__active")


def full_outer_null_safe(left: DataFrame, right: DataFrame, keys: list[str], nullable: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys + nullable else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        e = left[c] == r[f"__r_{c}"]
        cond = e if cond is None else cond & e
    for c in nullable:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = cond & e
    j = left.join(r, cond, "full_outer")
    return j.select(
        *[F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in keys],
        *[F.when(F.col("__open").isNotNull(), F.col(c)).otherwise(F.col(f"__r_{c}")).alias(c) for c in nullable],
        *[c for c in left.columns if c not in keys + nullable],
        *[c for c in right.columns if c not in keys + nullable],
    )


def closing_balances_from(inputs: GeneralInputs, tables: LedgerTables | None = None) -> DataFrame:
    """The eight measures per spine account (opening accounts of company-years having lines)."""
    movements = period_movements(inputs.lines).drop("n_lines")
    opening = opening_by_account(inputs.opening)
    joined = with_lines_in_k(opening, movements, [*K, "account"])
    return with_closing(joined).select(*K, "account", "name", *MEASURES)


def closing_balances(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    return closing_balances_from(general_inputs(tables, scope)).drop("name")


def trial_balance_rows(closing: DataFrame, chart: DataFrame, tables: LedgerTables | None = None) -> DataFrame:
    """Account, prefix, class, section and total rows in report order, with ``row_no`` per K.

    Accounts sort as text; each prefix row follows the last account of its
    prefix and each class row the last prefix row of its class (accounts
    sharing a prefix are contiguous in text order, so a sort key places them).
    """
    null_s = F.lit(None).cast("string")
    accounts = closing.select(
        *K,
        F.lit("account").alias("row_kind"),
        F.col("account").alias("code"),
        F.col("name").alias("label"),
        *MEASURES,
        F.lit(0).alias("__rank"),
        account_class(F.col("account")).alias("__class"),
        F.lit(0).alias("__class_tail"),
        account_prefix(F.col("account")).alias("__prefix"),
        F.lit(0).alias("__prefix_tail"),
        F.col("account").alias("__code"),
    )
    names = chart if tables is None else tables.dim(chart, "account_chart")
    rolled = prefix_rollup(closing).join(names, "code", "left")
    label = F.concat(F.col("code"), F.lit("-"), F.coalesce(F.col("name"), F.lit("")))
    is_prefix = F.col("level") == 2
    groups = rolled.select(
        *K,
        F.when(is_prefix, F.lit("prefix")).otherwise(F.lit("class")).alias("row_kind"),
        "code",
        label.alias("label"),
        *MEASURES,
        F.lit(0).alias("__rank"),
        F.substring(F.col("code"), 1, 1).alias("__class"),
        F.when(is_prefix, F.lit(0)).otherwise(F.lit(1)).alias("__class_tail"),
        F.when(is_prefix, F.col("code")).otherwise(null_s).alias("__prefix"),
        F.lit(1).alias("__prefix_tail"),
        null_s.alias("__code"),
    )
    sections = section_totals(closing).select(
        *K,
        F.when(F.col("section") == "all", F.lit("total")).otherwise(F.lit("section")).alias("row_kind"),
        F.col("section").alias("code"),
        null_s.alias("label"),
        *MEASURES,
        F.when(F.col("section") == "bilan", 1).when(F.col("section") == "gestion", 2).otherwise(3).alias("__rank"),
        null_s.alias("__class"),
        F.lit(0).alias("__class_tail"),
        null_s.alias("__prefix"),
        F.lit(0).alias("__prefix_tail"),
        null_s.alias("__code"),
    )
    rows = accounts.unionByName(groups).unionByName(sections)
    w = Window.partitionBy(*K).orderBy("__rank", "__class", "__class_tail", "__prefix", "__prefix_tail", "__code")
    return rows.select(
        *K,
        F.row_number().over(w).cast("int").alias("row_no"),
        "row_kind",
        "code",
        "label",
        *MEASURES,
    )


def trial_balance(tables: LedgerTables, scope: Scope = Scope(), bank: bool = False) -> DataFrame:
    """Trial balance per company and year (bank accounts only when ``bank``)."""
    closing = closing_balances_from(general_inputs(tables, scope, bank))
    chart = scan_chart_of_accounts(tables.account_chart)
    return trial_balance_rows(closing, chart, tables)


def trial_balance_detail(tables: LedgerTables, scope: Scope = Scope(), bank: bool = False) -> DataFrame:
    """Measures per opening (account, group account) pair, unmapped rows included, plus the signed balance.

    Lines match a pair on account and group account, null matching null;
    unmapped pairs never get movements.
    """
    inputs = general_inputs(tables, scope, bank)
    moves = movement_sums(inputs.lines, [*K, "account", "group_account"]).drop("n_lines")
    pairs = opening_by_pair(inputs.opening)
    joined = with_lines_in_k(pairs, moves, [*K, "account"], ["group_account"])
    unmapped = F.col("account") == UNMAPPED_ACCOUNT
    joined = joined.withColumn("move_debit", F.when(unmapped, F.lit(0)).otherwise(F.col("move_debit"))).withColumn(
        "move_credit", F.when(unmapped, F.lit(0)).otherwise(F.col("move_credit"))
    )
    out = with_closing(joined)
    return out.select(
        *K, "account", "group_account", "name", *MEASURES, money(F.col("cum_debit") - F.col("cum_credit")).alias("balance")
    )


def blank_zeros(trial: DataFrame) -> DataFrame:
    """Printed trial balance: zero opening, movement and cumulative cells blank on account and rollup rows."""
    blanked = MEASURES[:6]
    summary = F.col("row_kind").isin("section", "total")
    return trial.select(
        *K,
        "row_no",
        *[F.when(summary, F.col(m)).otherwise(F.nullif(F.col(m), F.lit(0))).alias(m) for m in blanked],
        "close_debit",
        "close_credit",
    )


def order_accounts(inputs: GeneralInputs) -> DataFrame:
    """Report order of spine accounts (text order) and of detail pairs (account, then group account, nulls last)."""
    spine = opening_by_account(inputs.opening).join(active_k(inputs.lines), K, "left_semi").select(*K, "account")
    accounts = spine.select(
        *K,
        F.lit("account").alias("kind"),
        "account",
        F.lit(None).cast("string").alias("group_account"),
        F.row_number().over(Window.partitionBy(*K).orderBy("account")).cast("int").alias("row_no"),
    )
    pairs = inputs.opening.select(*K, "account", "group_account").distinct().join(active_k(inputs.lines), K, "left_semi")
    pair_rows = pairs.select(
        *K,
        F.lit("pair").alias("kind"),
        "account",
        "group_account",
        F.row_number()
        .over(Window.partitionBy(*K).orderBy(F.col("account"), F.col("group_account").asc_nulls_last()))
        .cast("int")
        .alias("row_no"),
    )
    return accounts.unionByName(pair_rows)
