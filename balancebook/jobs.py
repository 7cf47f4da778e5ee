"""Job entry points: each function takes a SparkSession and the folder holding
the input tables (``<root>/<table>.parquet``) and returns the job's DataFrame.

Month ranges default to the whole year; reports take company codes and report years
to narrow the request, which reaches the file scan. Jobs that write tables (landing,
export) put their output in a new folder under the session's shared work
folder (``spark.checkpoint.dir``) unless a path is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.functions.columns import (
    account_class,
    account_prefix,
    credit_part,
    debit_part,
    empty_to_null,
    ledger_section,
    not_available_to_empty,
    trial_balance_section,
)
from balancebook.operators import aggregates as agg
from balancebook.operators import filters, joins
from balancebook.operators.ordering import positions
from balancebook.plans import balances, cash, journals, ledgers, partners, presentation, reconcile, settlement, statements, vouchers
from balancebook.plans import requests as report_requests
from balancebook.scope import K, Scope
from balancebook.session import shared_folder
from balancebook.sources import copies, deposits, export, ingest, listings, scans, workbooks
from balancebook.sources import report_workbooks as workbook_delivery
from balancebook.sources.tables import LedgerTables


def _t(spark: SparkSession, root: str) -> LedgerTables:
    return LedgerTables(spark, root)


def _scope(m1: int, m2: int, companies: list[str] | None = None, years: list[int] | None = None) -> Scope:
    return Scope(m1, m2, tuple(companies) if companies else None, tuple(years) if years else None)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a writing job, under the shared work folder."""
    return f"{shared_folder(spark)}/balancebook/{job}/{uuid.uuid4().hex}"


# Scans and filters


def scan_gl_postings(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Clean general journal lines of months m1..m2 (own company folder, dated in the folder
    year, account set), with whole-unit amounts."""
    return scans.scan_gl_postings(_t(spark, root).journal_lines, _scope(m1, m2, companies, years))


def scan_partner_postings(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Clean vendor and customer lines of months m1..m2 with a partner; amounts keep their cents."""
    return scans.scan_partner_postings(_t(spark, root).partner_lines, _scope(m1, m2, companies, years))


def scan_gl_opening(spark, root) -> DataFrame:
    """Opening rows with null sides as 0 and null accounts as the unmapped bucket."""
    return scans.scan_gl_opening(_t(spark, root).opening_balances)


def scan_partner_opening(spark, root) -> DataFrame:
    """Partner opening rows, repeats kept, null totals as 0."""
    return scans.scan_partner_opening(_t(spark, root).partner_openings)


def scan_chart_of_accounts(spark, root) -> DataFrame:
    """Chart code to name, the latest row of a repeated code winning."""
    return scans.scan_chart_of_accounts(_t(spark, root).account_chart)


def scan_account_set(spark, root) -> DataFrame:
    """The bank account set: distinct trimmed codes of the bank list."""
    return scans.scan_account_set(_t(spark, root).bank_codes)


def filter_period(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Journal lines dated within months m1..m2 of their folder year."""
    return filters.filter_period(_t(spark, root).journal_lines, _scope(m1, m2, companies, years))


def filter_company(spark, root) -> DataFrame:
    """Every journal line with its folder company and whether its company cell agrees."""
    return filters.filter_company(_t(spark, root).journal_lines)


def filter_mapped(spark, root) -> DataFrame:
    """Journal lines whose account is set and is not the unmapped bucket."""
    return filters.filter_mapped(_t(spark, root).journal_lines)


def filter_document(spark, root, documents: DataFrame | None = None) -> DataFrame:
    """Year lines of the requested documents (all documents by default), null accounts kept."""
    return filters.filter_document(_t(spark, root).journal_lines, documents)


def clean_values(spark, root) -> DataFrame:
    """Cell clean-up of every journal line: '' texts to null, null amounts to 0, '#N/A' type names to ''."""
    jl = _t(spark, root).journal_lines
    return jl.select(
        "line_seq",
        empty_to_null(F.col("text")).alias("text"),
        empty_to_null(F.col("reference")).alias("reference"),
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        not_available_to_empty(F.col("doc_type_name")).alias("doc_type_name"),
    )


def split_debit_credit(spark, root) -> DataFrame:
    """Each clean line's amount as a debit and a credit magnitude."""
    lines = scans.scan_gl_postings(_t(spark, root).journal_lines)
    return lines.select(
        "line_seq", "amount", debit_part(F.col("amount")).alias("debit"), credit_part(F.col("amount")).alias("credit")
    )


def split_balance_side(spark, root) -> DataFrame:
    """Each partner opening total as a debit or a credit magnitude."""
    return partners.split_balance_side(_t(spark, root))


def classify_accounts(spark, root) -> DataFrame:
    """Class, prefix and both section rules of every account in lines or openings."""
    t = _t(spark, root)
    accounts = (
        t.journal_lines.select("account")
        .unionByName(t.opening_balances.select("account"))
        .where(F.col("account").isNotNull())
        .distinct()
    )
    a = F.col("account")
    return accounts.select(
        "account",
        account_class(a).alias("class"),
        account_prefix(a).alias("prefix"),
        trial_balance_section(a).alias("tb_section"),
        ledger_section(a).alias("ledger_section"),
    )


def lookup_company(spark, root) -> DataFrame:
    """Company name of each company code on the lines, 'Unknown' when not listed."""
    t = _t(spark, root)
    return joins.lookup_company(t.journal_lines, t.companies, t)


# Masters and joins


def distinct_masters(spark, root) -> DataFrame:
    """Distinct accounts, account pairs and partner entries of the opening files."""
    t = _t(spark, root)
    return agg.distinct_masters(scans.scan_gl_opening(t.opening_balances), scans.scan_partner_opening(t.partner_openings))


def dedupe_keep_first(spark, root) -> DataFrame:
    """First opening row per group account of each company-year."""
    return agg.dedupe_keep_first(scans.scan_gl_opening(_t(spark, root).opening_balances))


def enrich_counterparty(spark, root) -> DataFrame:
    """Each clean line's offset group account resolved to its name and statutory account."""
    t = _t(spark, root)
    lines = scans.scan_gl_postings(t.journal_lines)
    opening = scans.scan_gl_opening(t.opening_balances)
    return joins.enrich_counterparty(lines, opening, t).select(
        "line_seq", "offset_account", "counter_group_name", "counter_account", "counter_account_name"
    )


def restrict_to_bank(spark, root) -> DataFrame:
    """Clean lines and opening rows on bank accounts."""
    t = _t(spark, root)
    bank_set = scans.scan_account_set(t.bank_codes)
    lines = joins.restrict_to_accounts(scans.scan_gl_postings(t.journal_lines), bank_set, t)
    opening = joins.restrict_to_accounts(scans.scan_gl_opening(t.opening_balances), bank_set, t)
    return lines.select(
        F.lit("line").alias("source"), F.col("line_seq").alias("id"), *K,
        F.lit(None).cast("int").alias("opening_seq"), "account",
    ).unionByName(
        opening.select(
            F.lit("opening").alias("source"), F.lit(None).cast("bigint").alias("id"), *K,
            F.col("line_seq").alias("opening_seq"), "account",
        )
    )


def join_account_spine(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Opening accounts of company-years with lines, with their clean-line counts."""
    t = _t(spark, root)
    lines = scans.scan_gl_postings(t.journal_lines, _scope(m1, m2, companies, years))
    return joins.join_account_spine(scans.scan_gl_opening(t.opening_balances), lines)


def join_account_pairs(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Opening (account, group account) pairs with their line counts, null matching null."""
    t = _t(spark, root)
    lines = scans.scan_gl_postings(t.journal_lines, _scope(m1, m2, companies, years))
    return joins.join_account_pairs(scans.scan_gl_opening(t.opening_balances), lines)


def join_partner_spine(spark, root) -> DataFrame:
    """One master row per opening-file partner with the total of its distinct rows."""
    return partners.join_partner_spine(_t(spark, root))


def join_active_partners(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Spine partners with lines in the period, with their line counts."""
    return partners.active_partners(_t(spark, root), _scope(m1, m2, companies, years))


def label_prefixes(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """'<code>-<name>' labels of the classes and 2-character prefixes of each spine."""
    t = _t(spark, root)
    lines = scans.scan_gl_postings(t.journal_lines, _scope(m1, m2, companies, years))
    spine = joins.spine_accounts(scans.scan_gl_opening(t.opening_balances), lines)
    return joins.label_prefixes(spine, scans.scan_chart_of_accounts(t.account_chart), t)


# Measures


def opening_by_account(spark, root) -> DataFrame:
    """Opening debit, credit and balance per account; classes 6-8 open at zero."""
    out = agg.opening_by_account(scans.scan_gl_opening(_t(spark, root).opening_balances))
    return out.select(*K, "account", "name", "open_debit", "open_credit", "open_balance")


def period_movements(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Debit and credit movement sums per account over clean lines of months m1..m2."""
    lines = scans.scan_gl_postings(_t(spark, root).journal_lines, _scope(m1, m2, companies, years))
    return agg.period_movements(lines).select(*K, "account", F.col("n_lines").cast("bigint"), "move_debit", "move_credit")


def closing_balances(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """The eight trial-balance measures per spine account."""
    return balances.closing_balances(_t(spark, root), _scope(m1, m2, companies, years))


def prefix_rollup(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Measure sums by 2-character prefix and by class."""
    return agg.prefix_rollup(balances.closing_balances(_t(spark, root), _scope(m1, m2, companies, years)))


def section_totals(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Balance-sheet, profit-and-loss and grand totals, always three rows per company-year."""
    return agg.section_totals(balances.closing_balances(_t(spark, root), _scope(m1, m2, companies, years)))


def monthly_subtotals(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Per spine account and month with lines: debit, credit and month-end balance."""
    return ledgers.monthly_subtotals(_t(spark, root), _scope(m1, m2, companies, years))


def ledger_totals(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Per spine account: line count, debit and credit sums and final balance."""
    return ledgers.ledger_totals(_t(spark, root), _scope(m1, m2, companies, years))


def running_balance(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Balance after each clean line of every spine account."""
    return ledgers.running_balance(_t(spark, root), _scope(m1, m2, companies, years))


def order_postings(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Position of each clean line within its account, by date then line_seq."""
    lines = scans.scan_gl_postings(_t(spark, root).journal_lines, _scope(m1, m2, companies, years))
    ranked = positions(lines.select("line_seq", *K, "account", "posting_date"), [*K, "account"], ["posting_date", "line_seq"], "line_no")
    return ranked.select("line_seq", *K, "account", F.col("line_no").cast("bigint"))


def order_accounts(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Report order of spine accounts and of detail pairs."""
    return balances.order_accounts(balances.general_inputs(_t(spark, root), _scope(m1, m2, companies, years)))


def interleave_subtotals(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Report position of every trial-balance row."""
    return balances.trial_balance(_t(spark, root), _scope(m1, m2, companies, years)).select(*K, "row_kind", "code", "row_no")


def carry_forward_balances(spark, root, m1=1) -> DataFrame:
    """Opening at month m1: the year opening plus the earlier months' amounts."""
    return reconcile.carry_forward_balances(_t(spark, root), m1)


def unreported_postings(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Journal lines of months m1..m2 that no general report shows, with the reason."""
    return reconcile.unreported_postings(_t(spark, root), _scope(m1, m2, companies, years))


# Reports


def trial_balance(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Trial balance per company and year with prefix, class, section and total rows."""
    return balances.trial_balance(_t(spark, root), _scope(m1, m2, companies, years))


def bank_trial_balance(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Trial balance of bank accounts only."""
    return balances.trial_balance(_t(spark, root), _scope(m1, m2, companies, years), bank=True)


def trial_balance_detail(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Measures per opening (account, group account) pair with the signed balance."""
    return balances.trial_balance_detail(_t(spark, root), _scope(m1, m2, companies, years))


def bank_trial_balance_detail(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Measures per (bank account, group account) pair with the signed balance."""
    return balances.trial_balance_detail(_t(spark, root), _scope(m1, m2, companies, years), bank=True)


def general_ledger(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Ledger of every spine account: opening, lines with running balance, monthly subtotals, total, closing."""
    return ledgers.general_ledger(_t(spark, root), _scope(m1, m2, companies, years))


def bank_ledger(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """General ledger of bank accounts, counterparties resolved among bank accounts only."""
    return ledgers.general_ledger(_t(spark, root), _scope(m1, m2, companies, years), bank=True)


def vendor_ledger(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Ledger of each vendor with lines in the period."""
    return ledgers.partner_ledger(_t(spark, root), "vendor", _scope(m1, m2, companies, years))


def customer_ledger(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Ledger of each customer with lines in the period."""
    return ledgers.partner_ledger(_t(spark, root), "customer", _scope(m1, m2, companies, years))


def vendor_balance(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Vendor trial balance with one total row per company-year."""
    return partners.partner_balance(_t(spark, root), "vendor", _scope(m1, m2, companies, years))


def customer_balance(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Customer trial balance with one total row per company-year."""
    return partners.partner_balance(_t(spark, root), "customer", _scope(m1, m2, companies, years))


def partner_totals(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Carry-forward totals of the partner balances per partner type and company-year."""
    return partners.partner_totals(_t(spark, root), _scope(m1, m2, companies, years))


def journal_voucher(spark, root, companies=None, years=None, documents: list[str] | None = None) -> DataFrame:
    """Voucher rows of every document, or of the given document numbers: lines in order, then a total row, with header values."""
    lines = _scope(1, 12, companies, years).narrow(_t(spark, root).journal_lines)
    return vouchers.journal_voucher(lines.where(F.col("document_no").isin(documents)) if documents else lines)


def voucher_totals(spark, root) -> DataFrame:
    """Debit and credit totals and line count of every document over its year."""
    return vouchers.voucher_totals(_t(spark, root).journal_lines)


def first_line_attributes(spark, root) -> DataFrame:
    """Header values of each document from its first line, nulls kept."""
    return vouchers.first_line_attributes(_t(spark, root).journal_lines)


def unbalanced_documents(spark, root) -> DataFrame:
    """Documents whose exact debit and credit totals differ."""
    return vouchers.unbalanced_documents(_t(spark, root).journal_lines)


def purchase_sales_journals(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Purchase and sales journal: invoice lines in date order with monthly subtotals and a total."""
    return journals.purchase_sales_journals(_t(spark, root).journal_lines, _scope(m1, m2, companies, years))


def income_statement(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Charges and income by account prefix and the net result, beside the previous year."""
    return statements.income_statement(_t(spark, root), _scope(m1, m2, companies, years))


def aged_partner_balances(spark, root, companies=None, years=None) -> DataFrame:
    """What customers owe and vendors are owed at year end, by the age of the open charges."""
    return partners.aged_partner_balances(_t(spark, root), _scope(1, 12, companies, years))


def match_payments(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Which payment settled which invoice of each vendor and customer, oldest first, and after how many days."""
    return settlement.match_payments(_t(spark, root), _scope(m1, m2, companies, years))


def cash_flow(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Where the money on the bank accounts came from and went to, per month."""
    return cash.cash_flow(_t(spark, root), _scope(m1, m2, companies, years))


def close_year(spark, root, companies=None, years=None, result_account: str = "130000", out_dir: str | None = None) -> DataFrame:
    """Close each year: the next year's openings, also stored as a table ``opening_balances.parquet`` for its reports."""
    closed = statements.close_year(_t(spark, root), _scope(1, 12, companies, years), result_account)
    path = f"{out_dir or run_folder(spark, 'closing')}/opening_balances.parquet"
    statements.as_opening_rows(closed).write.parquet(path)
    return spark.read.parquet(path).select(*closed.columns)


# Review


def reconcile_control_accounts(spark, root, companies=None, years=None) -> DataFrame:
    """Control accounts month by month: general journal against vendor and customer ledgers."""
    return reconcile.reconcile_control_accounts(_t(spark, root), _scope(1, 12, companies, years))


def opening_continuity(spark, root, companies=None, years=None) -> DataFrame:
    """Whether each year opens with the balances that the year before closed with."""
    return statements.opening_continuity(_t(spark, root), _scope(1, 12, companies, years))


def copied_extracts(spark, root) -> DataFrame:
    """Extract files that are copies of another in their folder, with the amounts counted twice."""
    return copies.copied_extracts(_t(spark, root).journal_lines)


# Presentation


def blank_zeros(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """The trial balance as printed, zero opening, movement and cumulative cells blank."""
    return balances.blank_zeros(balances.trial_balance(_t(spark, root), _scope(m1, m2, companies, years)))


def format_amount(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Printed debit and credit cells of every general-ledger row."""
    return presentation.ledger_amount_texts(ledgers.general_ledger(_t(spark, root), _scope(m1, m2, companies, years)))


def format_balance(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Printed balance of every general, vendor and customer ledger row."""
    t, s = _t(spark, root), _scope(m1, m2, companies, years)
    return presentation.ledger_balance_texts(
        ledgers.general_ledger(t, s), ledgers.partner_ledger(t, "vendor", s), ledgers.partner_ledger(t, "customer", s)
    )


def french_months(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """French month name of each monthly subtotal row."""
    return presentation.month_names(ledgers.monthly_subtotals(_t(spark, root), _scope(m1, m2, companies, years)))


def format_dates(spark, root) -> DataFrame:
    """Text forms of the dates of each clean line."""
    jl = _t(spark, root).journal_lines
    clean = jl.where(scans.filed_under_own_company() & scans.in_period(Scope()) & F.col("account").isNotNull())
    return presentation.date_texts(clean)


def fallback_label(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Printed label of each spine line: text, else reference, else the account name."""
    t, s = _t(spark, root), _scope(m1, m2, companies, years)
    _, spine, lines = ledgers.general_spine(t, s)
    in_spine = lines.join(t.dim(spine.select(*K, "account"), "opening_balances"), [*K, "account"], "left_semi")
    return in_spine.select("line_seq", F.coalesce(F.col("text"), F.col("reference"), F.col("name")).alias("label"))


def report_captions(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Heading, opening, closing and line-count captions of each general-ledger block."""
    t, s = _t(spark, root), _scope(m1, m2, companies, years)
    totals = ledgers.ledger_totals(t, s)
    _, spine, _ = ledgers.general_spine(t, s)
    return presentation.report_captions(totals, spine.select(*K, "account", "name"), s)


def stack_ledgers(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Start row of each general-ledger block on the consolidated bilan and gestion sheets."""
    t, s = _t(spark, root), _scope(m1, m2, companies, years)
    _, spine, lines = ledgers.general_spine(t, s)
    in_spine = lines.join(t.dim(spine.select(*K, "account"), "opening_balances"), [*K, "account"], "left_semi")
    per_account = in_spine.groupBy(*K, "account").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(F.month("posting_date")).alias("n_months")
    )
    sizes = spine.select(*K, "account").join(per_account, [*K, "account"], "left").select(
        *K, "account", (3 + F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("n_months"), F.lit(0))).alias("n_rows")
    )
    return presentation.stack_ledgers(sizes)


def stack_partner_ledgers(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """Start row of each partner's block on the consolidated vendor and customer sheets."""
    return presentation.stack_partner_ledgers(partners.partner_block_sizes(_t(spark, root), _scope(m1, m2, companies, years)))


def select_columns(spark, root) -> DataFrame:
    """Journal lines reduced to the 17 declared extract columns, keyed by line_seq and K."""
    jl = _t(spark, root).journal_lines
    return scans.select_columns(jl, keep=("line_seq", "report_year", "source_file"))


def present_columns(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """The general ledger with French column headers and printed amounts, dates and captions."""
    return presentation.printed_general_ledger(_t(spark, root), _scope(m1, m2, companies, years))


def printed_vendor_ledger(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """The vendor ledger with French column headers and printed amounts, dates and captions."""
    return presentation.printed_partner_ledger(_t(spark, root), "vendor", _scope(m1, m2, companies, years))


def printed_customer_ledger(spark, root, m1=1, m2=12, companies=None, years=None) -> DataFrame:
    """The customer ledger with French column headers and printed amounts, dates and captions."""
    return presentation.printed_partner_ledger(_t(spark, root), "customer", _scope(m1, m2, companies, years))


def apply_layout(spark, root, m1=1, m2=12, companies=None, years=None, layout: str = "CIV_LAYOUT") -> DataFrame:
    """The printed general ledger in a named layout (unknown names mean the default layout)."""
    return presentation.apply_layout(presentation.printed_general_ledger(_t(spark, root), _scope(m1, m2, companies, years)), layout)


# Ingest, change detection, export


def normalize_codes(spark, root) -> DataFrame:
    """Account codes and fiscal years of uploaded rows in canonical form."""
    return ingest.normalize_codes(_t(spark, root).raw_journal_rows)


def parse_dates(spark, root) -> DataFrame:
    """Posting dates, entry dates and entry times of uploaded rows parsed from spreadsheet text."""
    return ingest.parse_dates(_t(spark, root).raw_journal_rows)


def ingest_workbooks(spark, root, out_dir: str | None = None) -> DataFrame:
    """Spreadsheet rows of the deposited workbooks as text cells.

    All are decoded once, into ``cells`` below the output folder; unreadable
    workbooks and missing columns are listed in ``problems`` beside it.
    """
    out = out_dir or run_folder(spark, "workbooks")
    workbooks.workbook_cells(_t(spark, root).workbook_files).write.parquet(f"{out}/cells")
    cells = spark.read.schema(workbooks.CELL_SCHEMA).parquet(f"{out}/cells")
    workbooks.workbook_problems(cells).write.parquet(f"{out}/problems")
    return workbooks.journal_cells(cells)


def post_deposits(spark, root, out_dir: str | None = None) -> DataFrame:
    """Take the deposited workbooks into the journal; returns the rebuilt trial balances of the company-years they touch."""
    out = out_dir or run_folder(spark, "deposits")
    t = _t(spark, root)
    cells = deposits.decoded_once(spark, t.workbook_files, f"{out}/cells/{uuid.uuid4().hex}")
    return deposits.post_deposits(t, out, f"{out}/trial_balance", cells)


def conform_schema(spark, root) -> DataFrame:
    """Uploaded rows with every typed cell converted, unparsable cells null."""
    return ingest.conform_schema(_t(spark, root).raw_journal_rows)


def land_journal_extracts(spark, root, out_dir: str | None = None) -> DataFrame:
    """Land the uploads as a journal table partitioned by company and year; returns the landed rows."""
    out = out_dir or run_folder(spark, "landing")
    t = _t(spark, root)
    audit = ingest.ingest_audit(t.raw_journal_rows, t.file_listings)
    landed = ingest.write_landing(
        t.raw_journal_rows, f"{out}/journal_lines", f"{out}/quarantine", audit=audit, audit_path=f"{out}/ingest_audit"
    )
    return landed.select(*ingest.LANDED_COLUMNS)


def ingest_audit(spark, root) -> DataFrame:
    """Unreadable uploads, missing columns and mistyped cells of the latest listing."""
    t = _t(spark, root)
    return ingest.ingest_audit(t.raw_journal_rows, t.file_listings)


def union_extracts(spark, root) -> DataFrame:
    """Landed journal lines plus the kept upload rows, duplicates kept."""
    t = _t(spark, root)
    return ingest.union_extracts(t.journal_lines, t.raw_journal_rows)


def source_fingerprints(spark, root) -> DataFrame:
    """Fingerprint of each input set (tree, company, year) at each listing."""
    return listings.source_fingerprints(_t(spark, root).file_listings)


def changed_company_years(spark, root) -> DataFrame:
    """Input sets whose files changed between the earliest and the latest listing."""
    return listings.changed_company_years(_t(spark, root).file_listings)


def export_reports(spark, root, out_dir: str | None = None) -> DataFrame:
    """Write every report partitioned by company and year; returns the manifest of written outputs."""
    return export.export_reports(_t(spark, root), out_dir or run_folder(spark, "export"))


def report_workbooks(spark, root, out_dir: str | None = None) -> DataFrame:
    """Deliver every report as Excel workbooks, one per company and year and million rows; returns them with their bytes."""
    return workbook_delivery.report_workbooks(_t(spark, root), out_dir or run_folder(spark, "delivery"))


def requested_reports(spark, root, requests: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Deliver a batch of report requests; returns each request with its row count and sums.

    Without ``requests``, every report of every company for the second quarter of 2024.
    """
    t = _t(spark, root)
    asked = report_requests.all_reports(t, 2024, 4, 6) if requests is None else requests
    return report_requests.requested_reports(t, asked, out_dir or run_folder(spark, "requests"))
