"""Presentation expressions: French captions, month names, amounts and balances as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names printed on ledger subtotal rows, January to December.
FRENCH_MONTHS = [
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
]


# Short month names used in printed dates such as '09-Fev-2024', January to December.
FRENCH_SHORT_MONTHS = ["Jan", "Fev", "Mar", "Avr", "Mai", "Juin", "Juil", "Aou", "Sep", "Oct", "Nov", "Dec"]


def french_print_date(d: Column) -> Column:
    """'dd-Mmm-yyyy' with a French short month name: 2024-02-09 gives '09-Fev-2024'."""
    short = F.element_at(F.array(*[F.lit(m) for m in FRENCH_SHORT_MONTHS]), F.month(d))
    return F.concat_ws("-", F.date_format(d, "dd"), short, F.date_format(d, "yyyy"))


def french_month(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), month.cast("int"))


def spaced_digits(formatted: Column) -> Column:
    """'1,234,567' as printed by format_number, with spaces as thousands separators."""
    return F.translate(formatted, ",", " ")


def truncated_magnitude_text(amount: Column) -> Column:
    """Magnitude truncated toward zero to whole units: 1234567.89 -> '1 234 567'."""
    return spaced_digits(F.format_number(F.abs(amount).cast("bigint"), 0))


def rounded_magnitude_text(amount: Column) -> Column:
    """Magnitude rounded half to even to whole units: 2.50 -> '2', 3.50 -> '4'."""
    return spaced_digits(F.format_number(F.abs(amount), 0))


def format_amount(amount: Column) -> Column:
    """Printed debit or credit cell; null stays null."""
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(truncated_magnitude_text(amount))


def format_general_balance(balance: Column, rounded: Column) -> Column:
    """'D ' or 'C ' (zero is 'C 0'), then the magnitude; rounded where ``rounded`` is true, else truncated."""
    side = F.when(balance <= 0, F.lit("C ")).otherwise(F.lit("D "))
    digits = F.when(rounded, rounded_magnitude_text(balance)).otherwise(truncated_magnitude_text(balance))
    return F.when(balance.isNull(), F.lit(None).cast("string")).otherwise(F.concat(side, digits))


def format_partner_balance(balance: Column) -> Column:
    """'D ' or 'C ' (zero is 'D 0'), then the magnitude rounded half to even."""
    side = F.when(balance < 0, F.lit("C ")).otherwise(F.lit("D "))
    return F.when(balance.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(side, rounded_magnitude_text(balance))
    )


def day_text(d: Column) -> Column:
    return F.date_format(d, "dd/MM/yyyy")


def month_key(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def period_text(d: Column) -> Column:
    return F.date_format(d, "MM/yyyy")
