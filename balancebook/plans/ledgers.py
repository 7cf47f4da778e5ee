"""Ledgers: for each account (or partner) block, an opening row, every line with
its running balance, a subtotal after each month, a total and a closing row.

Plan shape, for every company and year at once:

* lines are joined to the account spine and to the counterparty lookup,
  both bounded dimensions of the opening file, broadcast;
* running balances and line positions come from ``running_totals``, a
  parallel prefix sum that splits hot accounts across tasks and shuffles
  the lines once;
* month subtotals, totals and the row numbers of summary rows roll up from
  that prefix sum's chunk table (at most twelve rows per block), so lines
  are read once;
* line, subtotal and summary rows are unioned by name; opening, total and
  closing rows come out of one projection per block.

``row_no`` of a line is 1 (opening) + its position + the number of earlier
months with lines; a month's subtotal follows its last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.functions.columns import credit_part, debit_part, money, sum_money, zero
from balancebook.operators.aggregates import monthly_running, opening_by_account, partner_spine
from balancebook.operators.joins import active_k, counterparty_lookup
from balancebook.operators.ordering import running_totals_with_chunks
from balancebook.plans.balances import general_inputs
from balancebook.scope import K, Scope
from balancebook.sources.scans import scan_partner_opening, scan_partner_postings
from balancebook.sources.tables import LedgerTables

LINE_ORDER = ["posting_date", "line_seq"]

GENERAL_COLUMNS = [
    "company_code", "report_year", "account", "row_no", "row_kind", "line_seq", "posting_date", "month",
    "document_no", "label", "counter_account", "debit", "credit", "balance",
]
PARTNER_COLUMNS = [
    "company_code", "report_year", "partner", "row_no", "row_kind", "line_seq", "posting_date", "month",
    "document_no", "label", "debit", "credit", "balance",
]


def _null(type_name: str) -> F.Column:
    return F.lit(None).cast(type_name)


def ordered_lines(lines: DataFrame, key: str, all_lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Lines of each block with ``line_pos`` (1..n) and ``run_amount`` (inclusive running sum),
    and the per-(block, month) summary of ``all_lines`` (default ``lines``) from the same chunk table."""
    ordered, chunks = running_totals_with_chunks(
        lines,
        [*K, key],
        LINE_ORDER,
        {"run_amount": F.col("amount"), "line_pos": F.lit(1).cast("bigint")},
        chunk_sums={"debit": debit_part(F.col("amount")), "credit": credit_part(F.col("amount"))},
        chunk_source=all_lines,
    )
    monthly = chunks.groupBy(*K, key, F.month("posting_date").alias("month")).agg(
        F.sum("line_pos").alias("n"),
        sum_money(F.col("debit")).alias("debit"),
        sum_money(F.col("credit")).alias("credit"),
        sum_money(F.col("run_amount")).alias("net"),
    )
    return ordered, monthly_running(monthly, [*K, key])


def ledger_rows(
    spine: DataFrame,
    lines: DataFrame,
    key: str,
    scope: Scope,
    keep_inactive: bool,
    line_values: dict[str, F.Column],
    tables: LedgerTables | None = None,
    spine_source: str = "opening_balances",
    all_lines: DataFrame | None = None,
) -> DataFrame:
    """Assemble ledger blocks.

    ``spine``: K, ``key``, ``opening``: the blocks. ``lines``: lines of spine
    blocks only, with K, ``key``, line_seq, posting_date, document_no, amount,
    ``opening`` and the columns used by ``line_values``; ``all_lines`` may add
    lines of other keys (they are ignored). With ``keep_inactive`` a spine
    entry without lines still gets opening, total and closing rows.
    """
    group = [*K, key]
    ordered, all_months = ordered_lines(lines, key, all_lines)
    if keep_inactive:
        # Blocks exist only in company-years having lines (of any key).
        spine = spine.join(all_months.select(*K).distinct(), K, "left_semi")
    spine_open = spine.select(*group, "opening")
    months = all_months.join(spine_open.select(*group), group, "left_semi")

    month_index = months.select(*group, "month", "month_index")
    if tables is not None:
        month_index = tables.dim(month_index, spine_source, factor=12)
    with_month = ordered.withColumn("month", F.month("posting_date")).join(month_index, [*group, "month"], "inner")
    line_rows = with_month.select(
        *group,
        (F.col("line_pos") + F.col("month_index")).cast("int").alias("row_no"),
        F.lit("line").alias("row_kind"),
        "line_seq",
        "posting_date",
        _null("int").alias("month"),
        "document_no",
        *[expr.alias(name) for name, expr in line_values.items()],
        debit_part(F.col("amount")).alias("debit"),
        credit_part(F.col("amount")).alias("credit"),
        money(F.col("opening") + F.col("run_amount")).alias("balance"),
    )

    subtotal_rows = months.join(spine_open, group, "inner").select(
        *group,
        (1 + F.col("cum_n") + F.col("month_index")).cast("int").alias("row_no"),
        F.lit("subtotal").alias("row_kind"),
        _null("bigint").alias("line_seq"),
        _null("date").alias("posting_date"),
        F.col("month").cast("int").alias("month"),
        _null("string").alias("document_no"),
        *[_null("string").alias(name) for name in line_values],
        "debit",
        "credit",
        money(F.col("opening") + F.col("cum_net")).alias("balance"),
    )

    totals = months.groupBy(*group).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_months"),
        sum_money(F.col("debit")).alias("debit"),
        sum_money(F.col("credit")).alias("credit"),
        sum_money(F.col("net")).alias("net"),
    )
    blocks = spine_open.join(totals, group, "left" if keep_inactive else "inner")
    blocks = blocks.select(
        *group,
        "opening",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("n_months"), F.lit(0)).alias("n_months"),
        F.coalesce(F.col("debit"), zero()).alias("debit"),
        F.coalesce(F.col("credit"), zero()).alias("credit"),
        money(F.col("opening") + F.coalesce(F.col("net"), zero())).alias("final"),
    )
    empty_values = [_null("string").alias(name) for name in line_values]
    null_m = _null("decimal(18,2)")
    def kind(name: str, row_no: F.Column, date: F.Column, debit: F.Column, credit: F.Column) -> F.Column:
        return F.struct(
            F.lit(name).alias("row_kind"),
            row_no.cast("bigint").alias("row_no"),
            date.alias("posting_date"),
            debit.alias("debit"),
            credit.alias("credit"),
            (F.col("opening") if name == "opening" else F.col("final")).alias("balance"),
        )

    kinds = F.array(
        kind("opening", F.lit(1), scope.start(F.col("report_year")), null_m, null_m),
        kind("total", 2 + F.col("n") + F.col("n_months"), _null("date"), F.col("debit"), F.col("credit")),
        kind("closing", 3 + F.col("n") + F.col("n_months"), scope.end(F.col("report_year")), null_m, null_m),
    )
    summary_rows = blocks.select(*group, F.inline(kinds)).select(
        *group,
        F.col("row_no").cast("int").alias("row_no"),
        "row_kind",
        _null("bigint").alias("line_seq"),
        "posting_date",
        _null("int").alias("month"),
        _null("string").alias("document_no"),
        *empty_values,
        "debit",
        "credit",
        "balance",
    )
    return line_rows.unionByName(subtotal_rows).unionByName(summary_rows)


def general_spine(
    tables: LedgerTables, scope: Scope, bank: bool = False, restrict: bool = True, extra_columns: tuple[str, ...] = ()
):
    """Inputs of the general ledger.

    Returns the clean inputs, the account spine (opening accounts of
    company-years having lines, with name and opening balance; every opening
    account when not ``restrict``) and the spine's lines with counter
    account, name and opening. Both lookups come
    from the opening file, a bounded dimension, and are broadcast.
    """
    inputs = general_inputs(tables, scope, bank, extra_columns)
    opening = opening_by_account(inputs.opening).select(*K, "account", "name", F.col("open_balance").alias("opening"))
    lookup = counterparty_lookup(inputs.opening).select(
        *K, "offset_account", "counter_account", "counter_group_name", "counter_account_name"
    )
    lines = inputs.lines.join(tables.dim(lookup, "opening_balances"), [*K, "offset_account"], "left").join(
        tables.dim(opening, "opening_balances"), [*K, "account"], "inner"
    )
    spine = opening.join(active_k(inputs.lines), K, "left_semi") if restrict else opening
    return inputs, spine, lines


def general_ledger_rows(
    tables: LedgerTables,
    scope: Scope = Scope(),
    bank: bool = False,
    extra_values: dict[str, F.Column] | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """General-ledger rows with ``extra_values`` (string expressions over the line's
    columns, ``extra_columns`` included) filled on line rows and null elsewhere."""
    inputs, spine, lines = general_spine(tables, scope, bank, restrict=False, extra_columns=extra_columns)
    values = {
        "label": F.coalesce(F.col("text"), F.col("reference"), F.col("name")),
        "counter_account": F.col("counter_account"),
        **(extra_values or {}),
    }
    return ledger_rows(spine, lines, "account", scope, True, values, tables, all_lines=inputs.lines)


def general_ledger(tables: LedgerTables, scope: Scope = Scope(), bank: bool = False) -> DataFrame:
    """Ledger of every spine account per company and year (bank accounts only when ``bank``).

    In bank mode the counterparty lookup holds only bank opening rows, so a
    counterpart outside the bank accounts shows a null counter account.
    """
    return general_ledger_rows(tables, scope, bank).select(*GENERAL_COLUMNS)


def partner_inputs(tables: LedgerTables, scope: Scope, partner_type: str, extra_columns: tuple[str, ...] = ()):
    """Partner spine (opening = signed total) and the lines of spine partners."""
    opening = scan_partner_opening(tables.partner_openings, scope, partner_type)
    spine = partner_spine(opening).select(*K, "partner", "name", F.col("total").alias("opening"))
    lines = scan_partner_postings(tables.partner_lines, scope, partner_type, extra_columns)
    lines = lines.join(tables.dim(spine.select(*K, "partner", "opening"), "partner_openings"), [*K, "partner"], "inner")
    return spine, lines


def partner_ledger_rows(
    tables: LedgerTables,
    partner_type: str,
    scope: Scope = Scope(),
    extra_values: dict[str, F.Column] | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Partner-ledger rows with ``extra_values`` (string expressions over the line's columns) filled on line rows."""
    spine, lines = partner_inputs(tables, scope, partner_type, extra_columns)
    values = {"label": F.coalesce(F.col("text"), F.col("reference"), F.lit("")), **(extra_values or {})}
    return ledger_rows(spine, lines, "partner", scope, False, values, tables, "partner_openings")


def partner_ledger(tables: LedgerTables, partner_type: str, scope: Scope = Scope()) -> DataFrame:
    """Ledger of each spine partner of the type having lines in the period; cents kept."""
    return partner_ledger_rows(tables, partner_type, scope).select(*PARTNER_COLUMNS)


def running_balance(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Balance after each clean line of every spine account: opening plus the running sum."""
    _, _, lines = general_spine(tables, scope)
    ordered, _ = ordered_lines(lines, "account")
    return ordered.select(
        "line_seq", *K, "account", "amount", money(F.col("opening") + F.col("run_amount")).alias("balance")
    )


def monthly_subtotals(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Per spine account and month with lines: debit, credit and month-end balance."""
    _, spine, lines = general_spine(tables, scope)
    months = lines.groupBy(*K, "account", F.month("posting_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        sum_money(debit_part(F.col("amount"))).alias("debit"),
        sum_money(credit_part(F.col("amount"))).alias("credit"),
        sum_money(F.col("amount")).alias("net"),
    )
    months = monthly_running(months, [*K, "account"])
    return months.join(spine.select(*K, "account", "opening"), [*K, "account"], "inner").select(
        *K,
        "account",
        F.col("month").cast("int").alias("month"),
        "debit",
        "credit",
        money(F.col("opening") + F.col("cum_net")).alias("month_end_balance"),
    )


def ledger_totals(tables: LedgerTables, scope: Scope = Scope()) -> DataFrame:
    """Per spine account: line count, period debit and credit, final balance."""
    _, spine, lines = general_spine(tables, scope)
    sums = lines.groupBy(*K, "account").agg(
        F.count(F.lit(1)).alias("n_lines"),
        sum_money(debit_part(F.col("amount"))).alias("debit"),
        sum_money(credit_part(F.col("amount"))).alias("credit"),
        sum_money(F.col("amount")).alias("net"),
    )
    joined = spine.join(sums, [*K, "account"], "left")
    return joined.select(
        *K,
        "account",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("debit"), zero()).alias("debit"),
        F.coalesce(F.col("credit"), zero()).alias("credit"),
        money(F.col("opening") + F.coalesce(F.col("net"), zero())).alias("final_balance"),
    )
