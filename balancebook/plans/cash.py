"""Cash flow statement: where the money on the bank accounts came from and went to, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.columns import account_prefix, money, positive_part, sum_money
from balancebook.scope import K, Scope
from balancebook.sources.scans import scan_account_set, scan_chart_of_accounts, scan_gl_postings
from balancebook.sources.tables import LedgerTables


def cash_flow(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Per month a 'flow' row for each account prefix that explains bank movements, a 'total' and an 'unexplained' row.

    The other lines of a document with a bank line explain it: a credit brings
    money in, a debit takes it out. Bank and explaining lines are stacked and
    summed in one aggregate.
    """
    banks = tables.dim(scan_account_set(tables.bank_codes).withColumn("bank", F.lit(True)), "bank_codes")
    lines = (
        scan_gl_postings(tables.journal_lines, scope).select(*K, "document_no", "account", "amount", F.month("posting_date").alias("month"))
        .join(banks, "account", "left")
    )
    bank = lines.where("bank")
    document = [*K, "document_no"]
    explaining = lines.where(F.col("bank").isNull()).join(bank.select(*document).distinct(), document, "left_semi")
    cash = bank.select(*K, "month", F.lit(None).cast("string").alias("code"), F.col("amount").alias("cash")).unionByName(
        explaining.select(*K, "month", account_prefix(F.col("account")).alias("code"), (-F.col("amount")).alias("cash"))
    )
    sums = cash.groupBy(*K, "month", "code").agg(
        sum_money(positive_part(F.col("cash"))).alias("inflow"), sum_money(positive_part(-F.col("cash"))).alias("outflow")
    )
    is_flow = F.col("code").isNotNull()
    net = F.col("inflow") - F.col("outflow")
    months = sums.groupBy(*K, "month").agg(
        *[sum_money(F.when(~is_flow, F.col(c))).alias(c) for c in ("inflow", "outflow")],
        sum_money(F.when(is_flow, -net).otherwise(net)).alias("rest"),
    )
    row = lambda kind, inflow, outflow: F.struct(F.lit(kind).alias("row_kind"), inflow.alias("inflow"), outflow.alias("outflow"))
    summary = months.select(*K, "month", F.inline(F.array(
        row("total", F.col("inflow"), F.col("outflow")),
        row("unexplained", positive_part(F.col("rest")), positive_part(-F.col("rest"))),
    )))
    names = tables.dim(scan_chart_of_accounts(tables.account_chart), "account_chart")
    flows = sums.where(is_flow).withColumn("row_kind", F.lit("flow")).join(names, "code", "left")
    return flows.unionByName(summary, allowMissingColumns=True).select(
        *K, F.col("month").cast("int").alias("month"), "row_kind", "code", "name", "inflow", "outflow", money(net).alias("net")
    )
