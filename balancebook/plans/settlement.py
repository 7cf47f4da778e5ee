"""Which payment settled which invoice of a partner, oldest first.

Debits and credits of a partner are each laid end to end on one line of amounts,
so each covers a stretch of it. Where a debit's and a credit's stretch overlap,
one settles the other. Every overlap ends where one of the two ends, so each end
only has to find the first stretch of the other side that reaches it: the number
of rows is at most that of the lines, and no line is joined with a range of others.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.columns import money
from balancebook.operators.aggregates import partner_spine
from balancebook.operators.materialize import materialized
from balancebook.operators.ordering import running_totals
from balancebook.scope import K, Scope
from balancebook.sources.scans import scan_partner_opening, scan_partner_postings
from balancebook.sources.tables import LedgerTables

PART_BITS = 20
SIDES = ["debit", "credit"]
BEFORE_ALL_LINES = "0001-01-01"


def first_from(rows: DataFrame, keys: list[str], place: str, values: list[str], bits: int = PART_BITS) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its first non-null one at the same or a later ``place`` of its group.

    ``place`` is a whole number from 0, at which each value stands at most once.
    A group is cut into parts of 2^bits places, and those into parts again, so
    that no task holds a whole group: what a part does not have itself comes from
    a table of the parts' first values.
    """
    return _first_from(rows.select(*keys, place, *values), keys, place, values, bits, depth=0)


def _first_from(rows: DataFrame, keys: list[str], place: str, values: list[str], bits: int, depth: int) -> DataFrame:
    part = f"__part{depth}"
    group = [*keys, part] if depth < 2 else keys
    back = Window.partitionBy(*group).orderBy(F.desc(place))
    # Parts look at later parts only; rows also at their own place.
    back = back.rowsBetween(Window.unboundedPreceding, -1) if depth else back.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(part, F.shiftright(place, bits)) if depth < 2 else rows
    near = rows.select("*", *[F.last(v, ignorenulls=True).over(back).alias(f"__near_{v}") for v in values])
    if depth == 2:
        return near.select(*keys, place, *[F.col(f"__near_{v}").alias(v) for v in values])
    parts = rows.groupBy(*group).agg(*[F.min_by(v, F.when(F.col(v).isNotNull(), F.col(place))).alias(v) for v in values])
    later = _first_from(parts, keys, part, values, bits, depth + 1).withColumnsRenamed({v: f"__later_{v}" for v in values})
    found = [F.coalesce(f"__near_{v}", f"__later_{v}").alias(v) for v in values]
    own = [F.col(v).isNotNull().alias(f"own_{v}") for v in values] if depth == 0 else []
    return near.join(later, group).select(*keys, place, *found, *own)


def match_payments(tables: LedgerTables, scope: Scope = Scope(), bits: int = PART_BITS) -> DataFrame:
    """One row per debit and credit of a partner that settle each other, with the amount and the days it took.

    The oldest open credit settles the oldest open debit until one side is used
    up. A partner's opening total comes before all its lines, and has no line
    number and no days. Days run from invoice to payment: for customers from
    debit to credit, for vendors from credit to debit.
    """
    key = ["partner_type", *K, "partner"]
    lines = scan_partner_postings(tables.partner_lines, scope).select(*key, "line_seq", "posting_date", "amount")
    openings = (
        partner_spine(scan_partner_opening(tables.partner_openings, scope)).join(lines.select(*key).distinct(), key, "left_semi")
        .select(*key, F.lit(None).cast("bigint").alias("line_seq"), F.lit(None).cast("date").alias("posting_date"), F.col("total").alias("amount"))
    )
    items = lines.unionByName(openings).where("amount <> 0").select(
        *key, "line_seq", "posting_date", F.when(F.col("amount") > 0, "debit").otherwise("credit").alias("side"),
        (F.abs("amount") * 100).cast("bigint").alias("cents"),
        F.coalesce("posting_date", F.lit(BEFORE_ALL_LINES).cast("date")).alias("day"), F.coalesce("line_seq", F.lit(0)).alias("seq"),
    )
    placed = running_totals(items, [*key, "side"], ["day", "seq"], {"end": F.col("cents")}, chunk_bits=bits)
    stretch = F.struct("line_seq", "posting_date", (F.col("end") - F.col("cents")).alias("start"), "end")
    # Read once for the lines and once for each table of parts.
    ends = materialized(placed.select(*key, "end", *[F.when(F.col("side") == s, stretch).alias(s) for s in SIDES]))
    met = first_from(ends, key, "end", SIDES, bits).where(F.col("debit").isNotNull() & F.col("credit").isNotNull())
    # Where a debit and a credit end together, both find the same pair: the debit's row stands for it.
    once = met.where(F.col("own_debit") | (F.col("debit.end") != F.col("end")))
    cents = F.col("end") - F.greatest("debit.start", "credit.start")
    days = F.datediff("credit.posting_date", "debit.posting_date")
    return once.select(
        *key, F.col("debit.line_seq").alias("debit_seq"), F.col("credit.line_seq").alias("credit_seq"),
        money(cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).alias("amount"),
        F.when(F.col("partner_type") == "customer", days).otherwise(-days).alias("days"),
    )
