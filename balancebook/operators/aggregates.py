"""Aggregates behind the trial balances and ledgers.

All of them are hash aggregates with a partial (map-side) step, so a hot
account or company shrinks to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.columns import (
    zero,
    account_class,
    account_prefix,
    credit_part,
    debit_part,
    is_profit_and_loss,
    money,
    positive_part,
    sum_money,
)
from balancebook.scope import K, UNMAPPED_ACCOUNT

MEASURES = [
    "open_debit",
    "open_credit",
    "move_debit",
    "move_credit",
    "cum_debit",
    "cum_credit",
    "close_debit",
    "close_credit",
]


def _opening_sides(debit_sum: F.Column, credit_sum: F.Column, account: F.Column) -> list[F.Column]:
    """open_debit = sum(debit), open_credit = |sum(credit)|; both 0 for classes 6-8."""
    pl = is_profit_and_loss(account)
    return [
        money(F.when(pl, zero()).otherwise(debit_sum)).alias("open_debit"),
        money(F.when(pl, zero()).otherwise(F.abs(credit_sum))).alias("open_credit"),
    ]


def opening_by_account(gl_opening: DataFrame) -> DataFrame:
    """Opening debit, credit and balance per (K, statutory account); name from the first row."""
    rows = gl_opening.where(F.col("account") != UNMAPPED_ACCOUNT)
    agg = rows.groupBy(*K, "account").agg(
        F.min_by(F.col("account_name"), F.col("line_seq")).alias("name"),
        sum_money(F.col("debit")).alias("__d"),
        sum_money(F.col("credit")).alias("__c"),
    )
    return agg.select(*K, "account", "name", *_opening_sides(F.col("__d"), F.col("__c"), F.col("account"))).withColumn(
        "open_balance", money(F.col("open_debit") - F.col("open_credit"))
    )


def opening_by_pair(gl_opening: DataFrame) -> DataFrame:
    """Opening per (K, account, group account) pair, unmapped rows and null group accounts included."""
    agg = gl_opening.groupBy(*K, "account", "group_account").agg(
        F.min_by(F.col("account_name"), F.col("line_seq")).alias("name"),
        sum_money(F.col("debit")).alias("__d"),
        sum_money(F.col("credit")).alias("__c"),
    )
    return agg.select(*K, "account", "group_account", "name", *_opening_sides(F.col("__d"), F.col("__c"), F.col("account")))


def movement_sums(lines: DataFrame, group: list[str]) -> DataFrame:
    """Line count, debit sum and credit-magnitude sum per group."""
    return lines.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_lines"),
        sum_money(debit_part(F.col("amount"))).alias("move_debit"),
        sum_money(credit_part(F.col("amount"))).alias("move_credit"),
    )


def period_movements(gl_lines: DataFrame) -> DataFrame:
    """Movement sums per (K, account) over clean lines, whether or not the account has an opening."""
    return movement_sums(gl_lines, [*K, "account"])


def with_closing(df: DataFrame) -> DataFrame:
    """From open_* and move_* (nulls as 0) derive cum_* and close_*; at most one closing side is set."""
    sides = {m: money(F.coalesce(F.col(m), zero())) for m in ["open_debit", "open_credit", "move_debit", "move_credit"]}
    cum_debit = money(sides["open_debit"] + sides["move_debit"])
    cum_credit = money(sides["open_credit"] + sides["move_credit"])
    net = cum_debit - cum_credit
    return df.withColumns(
        {
            **sides,
            "cum_debit": cum_debit,
            "cum_credit": cum_credit,
            "close_debit": positive_part(net),
            "close_credit": positive_part(-net),
        }
    )


def sum_measures() -> list[F.Column]:
    return [sum_money(F.col(m)).alias(m) for m in MEASURES]


def prefix_rollup(closing: DataFrame) -> DataFrame:
    """Plain sums of the eight measures by 2-character prefix (level 2) and by class (level 1).

    One pass with grouping sets: Spark expands each account row into both
    levels and aggregates them together (partial aggregation included).
    """
    staged = closing.select(
        *K,
        account_prefix(F.col("account")).alias("__prefix"),
        account_class(F.col("account")).alias("__class"),
        *MEASURES,
    )
    rolled = staged.groupingSets(
        [[*K, "__class", "__prefix"], [*K, "__class"]],
        *K,
        "__class",
        "__prefix",
    ).agg(*sum_measures(), F.grouping("__prefix").alias("__gid"))
    return rolled.select(
        *K,
        F.when(F.col("__gid") == 0, F.lit(2)).otherwise(F.lit(1)).alias("level"),
        F.when(F.col("__gid") == 0, F.col("__prefix")).otherwise(F.col("__class")).alias("code"),
        *MEASURES,
    )


SECTIONS = ["bilan", "gestion", "all"]


def section_totals(closing: DataFrame) -> DataFrame:
    """Exactly three rows per K: 'bilan', 'gestion' and 'all', zeros for an empty section.

    One aggregate per K with conditional sums, then the three sections are
    unpivoted, so no join is needed to show empty sections. The 24 sums are
    written as SQL expressions, which Spark builds in one call each.
    """
    conditions = {
        "bilan": "substring(account, 1, 1) NOT IN ('6', '7', '8')",
        "gestion": "substring(account, 1, 1) IN ('6', '7', '8')",
        "all": "true",
    }
    aggs = [
        F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN {m} ELSE 0 END), 0) AS decimal(18,2)) AS `{s}__{m}`")
        for s, cond in conditions.items()
        for m in MEASURES
    ]
    per_k = closing.groupBy(*K).agg(*aggs)
    structs = ", ".join(
        "named_struct('section', '{s}', {fields})".format(s=s, fields=", ".join(f"'{m}', `{s}__{m}`" for m in MEASURES))
        for s in SECTIONS
    )
    return per_k.select(*K, F.expr(f"inline(array({structs}))"))


def dedupe_keep_first(gl_opening: DataFrame) -> DataFrame:
    """First opening row (smallest line_seq) per (K, group account); a null group account is one group."""
    first = gl_opening.groupBy(*K, "group_account").agg(
        F.min_by(
            F.struct("line_seq", "group_account_name", "account", "account_name"),
            F.col("line_seq"),
        ).alias("__first")
    )
    return first.select(
        *K,
        "group_account",
        "__first.line_seq",
        "__first.group_account_name",
        "__first.account",
        "__first.account_name",
    )


def partner_spine(partner_opening: DataFrame) -> DataFrame:
    """One row per (partner_type, K, partner): sum of total over its distinct listed rows.

    Exact repeats count once; a partner listed with two names or totals adds
    both totals. The name kept is the smallest, for determinism.
    """
    distinct_rows = partner_opening.where(F.col("partner").isNotNull()).distinct()
    return distinct_rows.groupBy("partner_type", *K, "partner").agg(
        F.min("partner_name").alias("name"),
        sum_money(F.col("total")).alias("total"),
    )


def distinct_masters(gl_opening: DataFrame, partner_opening: DataFrame) -> DataFrame:
    """Distinct master keys tagged by kind: 'account', 'pair' and 'partner'."""
    null_s = F.lit(None).cast("string")
    null_m = F.lit(None).cast("decimal(18,2)")
    accounts = gl_opening.select(
        F.lit("account").alias("kind"), *K, null_s.alias("partner_type"),
        F.col("account").alias("code"), null_s.alias("code2"), null_m.alias("total"),
    ).distinct()
    pairs = gl_opening.select(
        F.lit("pair").alias("kind"), *K, null_s.alias("partner_type"),
        F.col("account").alias("code"), F.col("group_account").alias("code2"), null_m.alias("total"),
    ).distinct()
    partners = partner_opening.select(
        F.lit("partner").alias("kind"), *K, "partner_type",
        F.col("partner").alias("code"), F.col("partner_name").alias("code2"), F.col("total"),
    ).distinct()
    return accounts.unionByName(pairs).unionByName(partners)


def monthly_running(monthly: DataFrame, group: list[str]) -> DataFrame:
    """Month index and cumulative line count and net amount per group, in month order.

    ``monthly`` has one row per (group, month) with ``n`` and ``net``: at most
    twelve rows per group, so this window is cheap whatever the line volume.
    """
    w = Window.partitionBy(*group).orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.withColumn("month_index", F.row_number().over(w))
        .withColumn("cum_n", F.sum("n").over(upto))
        .withColumn("cum_net", money(F.sum("net").over(upto)))
    )
