"""Reconciliation views: what the general reports leave out, openings carried to a start month, and control accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.columns import credit_part, debit_part, folder_company, money, sum_money, whole_units, zero
from balancebook.operators.aggregates import opening_by_account
from balancebook.operators.joins import active_k
from balancebook.scope import K, UNMAPPED_ACCOUNT, Scope
from balancebook.sources.scans import (
    filed_under_own_company,
    in_period,
    scan_gl_opening,
    scan_gl_postings,
    scan_partner_postings,
)
from balancebook.sources.tables import LedgerTables


def unreported_postings(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Journal lines of the period that no general report shows, each with the first reason.

    misfiled: the company cell differs from the company folder; no_account: the
    account is empty; not_in_opening: the company-year's opening file does not
    list the account. Amounts are whole units, as reports count them.
    """
    lines = scope.narrow(tables.journal_lines).where(in_period(scope))
    accounts = (
        scan_gl_opening(tables.opening_balances, scope)
        .where(F.col("account") != UNMAPPED_ACCOUNT)
        .select(*K, "account")
        .distinct()
        .withColumn("__listed", F.lit(True))
    )
    own = F.coalesce(F.col("company_code") == folder_company(F.col("source_file")), F.lit(False))
    reason = (
        F.when(~own, F.lit("misfiled"))
        .when(F.col("account").isNull(), F.lit("no_account"))
        .when(F.col("__listed").isNull(), F.lit("not_in_opening"))
    )
    return (
        lines.join(tables.dim(accounts, "opening_balances"), [*K, "account"], "left")
        .select("line_seq", *K, "account", reason.alias("reason"), whole_units(F.col("amount")).alias("amount"))
        .where(F.col("reason").isNotNull())
    )


def carry_forward_balances(tables: LedgerTables, first_month: int = 1, scope: Scope = Scope()) -> DataFrame:
    """Opening per spine account at ``first_month``: the year opening plus the earlier months' amounts."""
    year_scope = scope.with_months(1, 12)
    lines = scan_gl_postings(tables.journal_lines, year_scope)
    opening = opening_by_account(scan_gl_opening(tables.opening_balances, year_scope))
    spine = opening.join(active_k(lines), K, "left_semi")
    if first_month > 1:
        earlier_lines = scan_gl_postings(tables.journal_lines, scope.with_months(1, first_month - 1))
        earlier = earlier_lines.groupBy(*K, "account").agg(sum_money(F.col("amount")).alias("earlier"))
        spine = spine.join(earlier, [*K, "account"], "left")
    else:
        spine = spine.withColumn("earlier", zero())
    return spine.select(
        *K,
        "account",
        F.col("open_balance").alias("year_opening"),
        F.coalesce(F.col("earlier"), zero()).alias("earlier"),
        money(F.col("open_balance") + F.coalesce(F.col("earlier"), zero())).alias("opening_at_start"),
    )


def reconcile_control_accounts(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Monthly debits and credits of each control account in the general journal beside those of the partner ledgers.

    Control accounts are the accounts that partner lines stand on, in any
    company and year. Both sides keep their cents here. Both are stacked and
    summed in one aggregate, so a hot account shrinks before it is shuffled.
    """
    partner = scan_partner_postings(tables.partner_lines, scope).where(F.col("account").isNotNull())
    every = scan_partner_postings(tables.partner_lines)
    control = every.where(F.col("account").isNotNull()).select("account").distinct()
    general = scope.narrow(tables.journal_lines).where(filed_under_own_company() & in_period(scope))
    general = general.join(tables.dim(control, "partner_lines"), "account", "left_semi")
    side = lambda lines, name: lines.select(
        *K, "account", F.month("posting_date").alias("month"), F.lit(name).alias("side"), F.coalesce("amount", zero()).alias("amount")
    )
    sums = {
        f"{name}_{kind}": sum_money(F.when(F.col("side") == name, part(F.col("amount")))).alias(f"{name}_{kind}")
        for name in ("general", "partner")
        for kind, part in (("debit", debit_part), ("credit", credit_part))
    }
    difference = (F.col("general_debit") - F.col("general_credit")) - (F.col("partner_debit") - F.col("partner_credit"))
    stacked = side(general, "general").unionByName(side(partner, "partner"))
    return stacked.groupBy(*K, "account", "month").agg(*sums.values()).withColumn("difference", money(difference))
