"""Purchase and sales journals: every invoice line in date order, with monthly subtotals and a total.

One journal may hold most lines of a company, so its rows are never numbered in
one window. Lines are counted per chunk (at most 2^20 lines of one document of
one day); a day's chunks, then a year's days, are added up in order, and each
line's number is its place in the chunk plus what comes before. Lines are
shuffled once, by chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.columns import credit_part, debit_part, empty_to_null, sum_money, whole_units
from balancebook.operators.aggregates import monthly_running
from balancebook.operators.filters import year_lines
from balancebook.operators.materialize import materialized
from balancebook.operators.ordering import CHUNK_BITS
from balancebook.scope import K, Scope

# Document types of vendor and customer invoices, and the journal that lists them.
INVOICE_JOURNALS = {"KR": "achats", "DR": "ventes"}

JOURNAL_COLUMNS = [
    "company_code", "report_year", "journal", "row_no", "row_kind", "month", "line_seq", "posting_date",
    "document_no", "account", "text", "debit", "credit",
]


def invoice_lines(journal_lines: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Lines of vendor and customer invoices as printed on vouchers, with their journal."""
    journal = F.coalesce(*[F.when(F.col("doc_type") == t, F.lit(j)) for t, j in INVOICE_JOURNALS.items()])
    month = F.month("posting_date")
    lines = year_lines(scope.narrow(journal_lines)).where(
        F.col("doc_type").isin(*INVOICE_JOURNALS) & month.between(scope.first_month, scope.last_month)
    )
    amount = whole_units(F.col("amount"))
    return lines.select(
        *K, journal.alias("journal"), "line_seq", "posting_date", "document_no", "account",
        empty_to_null(F.col("text")).alias("text"), debit_part(amount).alias("debit"), credit_part(amount).alias("credit"),
    )


def purchase_sales_journals(journal_lines: DataFrame, scope: Scope = Scope(), chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """'line' rows by date, document number (null first) and ``line_seq``; after each month a 'subtotal', last a 'total'."""
    group = [*K, "journal"]
    # Lines without a document number come first within their day.
    numbered = F.col("document_no").isNotNull().alias("numbered")
    chunk = F.shiftright("line_seq", chunk_bits).alias("chunk")
    lines = invoice_lines(journal_lines, scope).select("*", numbered, F.coalesce("document_no", F.lit("")).alias("document"), chunk)
    inside = ["numbered", "document", "chunk"]
    key = [*group, "posting_date", *inside]
    chunks = materialized(
        lines.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"), sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit")
        )
    )

    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    of_year = Window.partitionBy(*group).orderBy("posting_date")
    days = chunks.groupBy(*group, "posting_date").agg(F.sum("n").alias("n")).select(
        *group, "posting_date", before(of_year).alias("days_before"), F.dense_rank().over(Window.partitionBy(*group).orderBy(F.month("posting_date"))).alias("month_index"),
    )
    of_day = Window.partitionBy(*group, "posting_date").orderBy(*inside)
    starts = chunks.select(*key, before(of_day).alias("day_before")).join(days, [*group, "posting_date"])
    # A month's subtotal stands before the lines of all later months.
    start = F.col("days_before") + F.col("day_before") + F.col("month_index") - 1
    placed = lines.repartition(*key).join(starts.select(*key, start.alias("start")), key)
    place = F.row_number().over(Window.partitionBy(*key).orderBy("line_seq"))
    line_rows = placed.select(
        *group, (F.col("start") + place).alias("row_no"), F.lit("line").alias("row_kind"), F.month("posting_date").alias("month"),
        "line_seq", "posting_date", "document_no", "account", "text", "debit", "credit",
    )

    monthly = chunks.groupBy(*group, F.month("posting_date").alias("month")).agg(
        F.sum("n").alias("n"), sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit")
    )
    months = monthly_running(monthly.withColumn("net", F.col("debit") - F.col("credit")), group)
    subtotals = months.select(
        *group, (F.col("cum_n") + F.col("month_index")).alias("row_no"), F.lit("subtotal").alias("row_kind"), "month", "debit", "credit"
    )
    totals = monthly.groupBy(*group).agg(
        (F.sum("n") + F.count(F.lit(1)) + 1).alias("row_no"), F.lit("total").alias("row_kind"), F.lit(None).cast("int").alias("month"),
        sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit"),
    )
    return line_rows.unionByName(subtotals.unionByName(totals), allowMissingColumns=True).select(*JOURNAL_COLUMNS)
