"""Column expressions shared by the reports. All are native Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
# Amounts: exact decimals with cents (named as a type string, which is cheaper to pass to Spark than a type object).
MONEY = "decimal(18,2)"

# First characters of the charge, income and other-result classes: their
# opening balances are not carried forward, and the trial balance puts them
# in the profit-and-loss section.
PROFIT_AND_LOSS_CLASSES = ["6", "7", "8"]
BALANCE_SHEET_CLASSES = ["1", "2", "3", "4", "5"]

# Marker some extract cells hold instead of a document type name.
NOT_AVAILABLE = "#N/A"


def zero() -> Column:
    """Decimal zero of the money type."""
    return F.expr("CAST(0 AS DECIMAL(18,2))")


def money(c: Column) -> Column:
    return c.cast(MONEY)


def path_segment(path: Column, n: int) -> Column:
    """The ``n``-th (1-based) '/'-separated segment of a relative path; null when the path is shorter."""
    return F.try_element_at(F.split(path, "/"), F.lit(n))


def folder_company(source_file: Column) -> Column:
    """Company folder a file was filed under: ``<tree>/<company>/<year>/<file>``."""
    return path_segment(source_file, 2)


def empty_to_null(c: Column) -> Column:
    """'' becomes null; a cell of blanks is kept as it is."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def not_available_to_empty(c: Column) -> Column:
    return F.when(c == NOT_AVAILABLE, F.lit("")).otherwise(c)


def whole_units(amount: Column) -> Column:
    """Null as 0, then truncated toward zero to whole units (2500.90 -> 2500, -12.99 -> -12)."""
    return money(F.coalesce(amount, zero()).cast("bigint"))


def debit_part(amount: Column) -> Column:
    """The amount when above zero, else 0."""
    return money(F.when(amount > 0, amount).otherwise(zero()))


def credit_part(amount: Column) -> Column:
    """The magnitude of the amount when zero or below, else 0."""
    return money(F.when(amount <= 0, -amount).otherwise(zero()))


def positive_part(c: Column) -> Column:
    return money(F.greatest(c, zero()))


def account_class(account: Column) -> Column:
    return F.substring(account, 1, 1)


def account_prefix(account: Column) -> Column:
    return F.substring(account, 1, 2)


def is_profit_and_loss(account: Column) -> Column:
    return account_class(account).isin(PROFIT_AND_LOSS_CLASSES)


def trial_balance_section(account: Column) -> Column:
    """'gestion' for classes 6-8, 'bilan' for everything else (class 9 included)."""
    return F.when(is_profit_and_loss(account), F.lit("gestion")).otherwise(F.lit("bilan"))


def ledger_section(account: Column) -> Column:
    """'bilan' for classes 1-5, 'gestion' for 6-8, null otherwise (class 9 is on no sheet)."""
    cls = account_class(account)
    return (
        F.when(cls.isin(BALANCE_SHEET_CLASSES), F.lit("bilan"))
        .when(cls.isin(PROFIT_AND_LOSS_CLASSES), F.lit("gestion"))
        .otherwise(F.lit(None).cast("string"))
    )


def trim_all(c: Column) -> Column:
    """Strip leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def sum_money(c: Column) -> Column:
    """Sum that is 0, not null, over no rows or all-null input."""
    return money(F.coalesce(F.sum(c), zero()))
