"""Presentation of the typed reports: printed amounts, captions, month names,
consolidated-sheet layout and French column headers.

Reports keep typed values; this module turns them into the text a reader
sees, as a separate projection that never changes the numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.columns import ledger_section
from balancebook.functions.formatting import (
    day_text,
    format_amount,
    format_general_balance,
    format_partner_balance,
    french_month,
    month_key,
    period_text,
    rounded_magnitude_text,
)
from balancebook.scope import K, UNMAPPED_ACCOUNT, Scope

# Rows between two account blocks on a consolidated ledger sheet, beyond the
# block's own rows (heading, column headers and spacing).
BLOCK_GAP_ROWS = 7


def ledger_amount_texts(general_ledger: DataFrame) -> DataFrame:
    return general_ledger.select(
        *K,
        "account",
        "row_no",
        format_amount(F.col("debit")).alias("debit_text"),
        format_amount(F.col("credit")).alias("credit_text"),
    )


def ledger_balance_texts(general: DataFrame, vendor: DataFrame, customer: DataFrame) -> DataFrame:
    """Printed balance of every ledger row.

    General ledger: zero prints 'C 0'; the opening row and the closing row of
    a block without lines (row 3) are rounded, other rows truncated. Partner
    ledgers: zero prints 'D 0', always rounded half to even.
    """
    rounded = (F.col("row_kind") == "opening") | ((F.col("row_kind") == "closing") & (F.col("row_no") == 3))
    g = general.select(
        F.lit("general").alias("ledger"), *K, "account", "row_no",
        format_general_balance(F.col("balance"), rounded).alias("balance_text"),
    )

    def partner(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("ledger"), *K, F.col("partner").alias("account"), "row_no",
            format_partner_balance(F.col("balance")).alias("balance_text"),
        )

    return g.unionByName(partner(vendor, "vendor")).unionByName(partner(customer, "customer"))


def month_names(monthly: DataFrame) -> DataFrame:
    return monthly.select(*K, "account", "month", french_month(F.col("month")).alias("month_name"))


def date_texts(gl_lines_with_entry: DataFrame) -> DataFrame:
    return gl_lines_with_entry.select(
        "line_seq",
        day_text(F.col("posting_date")).alias("date_text"),
        month_key(F.col("posting_date")).alias("month_key"),
        period_text(F.col("posting_date")).alias("period"),
        F.date_format(F.col("entry_date"), "yyyy-MM-dd").alias("entry_date_text"),
        "entry_time",
    )


def report_captions(ledger_totals: DataFrame, names: DataFrame, scope: Scope) -> DataFrame:
    """Block heading, opening and closing notes and line-count caption of each general-ledger block."""
    year = F.col("report_year")
    return ledger_totals.join(names, [*K, "account"], "left").select(
        *K,
        "account",
        F.concat(F.lit("Compte "), F.col("account"), F.lit(" "), F.coalesce(F.col("name"), F.lit(""))).alias("heading"),
        F.concat(F.lit("REPORT AU "), day_text(scope.start(year))).alias("opening_caption"),
        F.concat(F.lit("SOLDE AU "), day_text(scope.end(year))).alias("closing_caption"),
        F.concat(F.col("n_lines").cast("string"), F.lit(" ligne(s)")).alias("count_caption"),
    )


def stack_ledgers(block_sizes: DataFrame) -> DataFrame:
    """Start row of each block on the 'bilan' (classes 1-5) and 'gestion' (6-8) sheets.

    ``block_sizes``: K, account, n_rows. Blocks follow in account text order;
    each starts ``n_rows + 7`` rows after the previous one. The window runs
    per (company, year, sheet) over one row per account, not per line.
    """
    on_sheet = block_sizes.withColumn("sheet", ledger_section(F.col("account"))).where(F.col("sheet").isNotNull())
    earlier = Window.partitionBy(*K, "sheet").orderBy("account").rowsBetween(Window.unboundedPreceding, -1)
    return on_sheet.select(
        *K,
        "sheet",
        "account",
        F.col("n_rows").cast("int").alias("n_rows"),
        (1 + F.coalesce(F.sum(F.col("n_rows") + BLOCK_GAP_ROWS).over(earlier), F.lit(0))).cast("bigint").alias("start_row"),
    )


def stack_partner_ledgers(block_sizes: DataFrame) -> DataFrame:
    """Start row of each partner's block on its company-year's vendor or customer sheet, in text order of partner.

    ``block_sizes``: partner_type, K, partner, n_rows; one row per partner, not per line.
    """
    sheet = ["partner_type", *K]
    earlier = Window.partitionBy(*sheet).orderBy("partner").rowsBetween(Window.unboundedPreceding, -1)
    start = 1 + F.coalesce(F.sum(F.col("n_rows") + BLOCK_GAP_ROWS).over(earlier), F.lit(0))
    return block_sizes.select(*sheet, "partner", F.col("n_rows").cast("int").alias("n_rows"), start.cast("bigint").alias("start_row"))


# French headers of the general ledger, in printed order; the row number comes last.
LEDGER_HEADERS = {
    "company_code": "Code Entreprise",
    "company_name": "Nom Entreprise",
    "fiscal_year": "Année Fiscale",
    "account": "Compte SYSCOHADA",
    "account_name": "Compte SYSCOHADA Desc",
    "group_account": "Compte IFRS",
    "group_account_name": "Desc Compte IFRS",
    "posting_date": "Date",
    "doc_type": "Type de pièce",
    "doc_type_name": "Désignation Type de pièce",
    "document_no": "Pièce",
    "reference": "Référence",
    "debit": "Débit",
    "credit": "Crédit",
    "balance": "Solde",
    "label": "Libellé",
    "entry_date": "Date de Saisie",
    "entry_time": "Heure de Saisie",
    "user_id": "Utilisateur SAP",
    "offset_account": "Contrepartie IFRS",
    "counter_group_name": "Contrepartie IFRS Desc",
    "counter_account": "Contrepartie SYSCOHADA",
    "counter_account_name": "Contrepartie SYSCOHADA Desc",
    "row_no": "Ligne",
}


@dataclass(frozen=True)
class Layout:
    """Column relabelling, then exclusion by the new label."""

    name: str
    excluded: tuple[str, ...] = ()
    relabel: dict[str, str] = field(default_factory=dict)


# The two layouts of the printed general ledger: everything, or without the
# group (IFRS) columns and entry details, with statutory columns renamed.
LAYOUTS = {
    "default": Layout("default"),
    "CIV_LAYOUT": Layout(
        "CIV_LAYOUT",
        excluded=(
            "Compte IFRS",
            "Desc Compte IFRS",
            "Date de Saisie",
            "Heure de Saisie",
            "Utilisateur SAP",
            "Contrepartie IFRS",
            "Contrepartie IFRS Desc",
        ),
        relabel={
            "Compte SYSCOHADA": "Compte Général",
            "Compte SYSCOHADA Desc": "Libelle du Compte",
            "Contrepartie SYSCOHADA": "Contrepartie",
            "Contrepartie SYSCOHADA Desc": "Libelle Contrepartie",
        },
    ),
}


def printed_general_ledger(tables, scope: Scope = Scope()) -> DataFrame:
    """General ledger rows as printed: text dates and amounts, captions, French headers.

    The printable attributes of each line (group account, names, entry
    fields) travel with the line through the ledger's single pass; account
    names come from the bounded opening dimension.
    """
    from balancebook.plans.ledgers import general_ledger_rows
    from balancebook.sources.scans import scan_gl_opening, scan_gl_postings

    extra_columns = ("company_name", "fiscal_year", "group_account_name", "entry_date", "entry_time", "user_id")
    as_text = {
        "company_name": F.col("company_name"),
        "fiscal_year": F.col("fiscal_year").cast("string"),
        "group_account": F.col("group_account"),
        "group_account_name": F.col("group_account_name"),
        "doc_type": F.col("doc_type"),
        "doc_type_name": F.col("doc_type_name"),
        "reference": F.col("reference"),
        "offset_account": F.col("offset_account"),
        "counter_group_name": F.col("counter_group_name"),
        "counter_account_name": F.col("counter_account_name"),
        "entry_date": F.date_format("entry_date", "yyyy-MM-dd"),
        "entry_time": F.col("entry_time"),
        "user_id": F.col("user_id"),
    }
    gl = general_ledger_rows(tables, scope, extra_values=as_text, extra_columns=extra_columns)
    opening = scan_gl_opening(tables.opening_balances, scope).where(F.col("account") != UNMAPPED_ACCOUNT)
    # Per account: its name, its number of lines and the group account its opening and closing rows show, that
    # of the block's first line, or of the account's first opening row when it has no line.
    first_line = (
        scan_gl_postings(tables.journal_lines, scope)
        .join(opening.select(*K, "account").distinct(), [*K, "account"], "left_semi")
        .groupBy(*K, "account")
        .agg(
            F.min_by("group_account", F.struct("posting_date", "line_seq")).alias("line_group_account"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    names = (
        opening.groupBy(*K, "account")
        .agg(
            F.min_by("account_name", "line_seq").alias("account_name"),
            F.min_by("group_account", "line_seq").alias("opening_group_account"),
        )
        .join(first_line, [*K, "account"], "left")
        .select(
            *K,
            "account",
            "account_name",
            F.coalesce("line_group_account", "opening_group_account").alias("block_group_account"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        )
    )
    year = F.col("report_year")
    label = (
        F.when(F.col("row_kind") == "opening", F.concat(F.lit("REPORT AU "), day_text(scope.start(year))))
        .when(F.col("row_kind") == "closing", F.concat(F.lit("SOLDE AU "), day_text(scope.end(year))))
        .otherwise(F.col("label"))
    )
    date_cell = (
        F.when(F.col("row_kind") == "subtotal", F.lit("Sous-Total"))
        .when(F.col("row_kind") == "total", F.lit("TOTAL"))
        .otherwise(day_text(F.col("posting_date")))
    )
    kind_cell = (
        F.when(F.col("row_kind") == "subtotal", french_month(F.col("month")))
        .when(F.col("row_kind") == "total", F.concat(F.col("n_lines").cast("string"), F.lit(" ligne(s)")))
        .when(F.col("row_kind") == "closing", F.lit("SOLDE"))
        .otherwise(F.col("doc_type"))
    )
    rounded = (F.col("row_kind") == "opening") | ((F.col("row_kind") == "closing") & (F.col("row_no") == 3))
    printed = gl.join(tables.dim(names, "opening_balances"), [*K, "account"], "left").select(
        *K,
        "account",
        "account_name",
        "row_no",
        "row_kind",
        date_cell.alias("posting_date"),
        kind_cell.alias("doc_type"),
        "company_name",
        "fiscal_year",
        F.when(F.col("row_kind").isin("opening", "closing"), F.col("block_group_account"))
        .otherwise(F.col("group_account"))
        .alias("group_account"),
        "group_account_name",
        "document_no",
        "doc_type_name",
        label.alias("label"),
        "reference",
        format_amount(F.col("debit")).alias("debit"),
        format_amount(F.col("credit")).alias("credit"),
        format_general_balance(F.col("balance"), rounded).alias("balance"),
        "offset_account",
        "counter_group_name",
        "counter_account",
        "counter_account_name",
        "entry_date",
        "entry_time",
        "user_id",
    )
    # The year and row number put the rows in order; nothing else is added to the printed columns.
    return present_columns(printed.select(*LEDGER_HEADERS, "report_year"))


# The 14 printed columns of vendor and customer ledgers, in order, then what puts the rows in order.
PARTNER_LEDGER_HEADERS = {
    **{c: LEDGER_HEADERS[c] for c in (
        "company_code", "company_name", "fiscal_year", "posting_date", "doc_type", "doc_type_name", "document_no", "reference",
        "debit", "credit", "balance", "label", "offset_account", "counter_group_name",
    )},
    "partner": "partner",
    "row_no": LEDGER_HEADERS["row_no"],
}


def printed_partner_ledger(tables, partner_type: str, scope: Scope = Scope()) -> DataFrame:
    """Vendor or customer ledger rows as printed: text dates, amounts rounded to whole units, captions, French headers.

    Opening and closing rows show the company name of the block's first line.
    """
    from balancebook.plans.ledgers import partner_ledger_rows
    from balancebook.sources.scans import scan_partner_postings

    extra = ("company_name", "fiscal_year", "doc_type", "doc_type_name", "offset_account")
    values = {c: F.col(c).cast("string") for c in (*extra, "reference")} | {"counter_group_name": F.col("offset_account_name")}
    rows = partner_ledger_rows(tables, partner_type, scope, values, extra)
    blocks = (
        scan_partner_postings(tables.partner_lines, scope, partner_type, ("company_name",))
        .groupBy(*K, "partner")
        .agg(F.min_by("company_name", F.struct("posting_date", "line_seq")).alias("block_company"), F.count(F.lit(1)).alias("n_lines"))
    )
    year, kind = F.col("report_year"), F.col("row_kind")
    cells = {
        "company_name": F.when(kind.isin("opening", "closing"), F.col("block_company")).otherwise(F.col("company_name")),
        "label": F.when(kind == "opening", F.concat(F.lit("REPORT AU "), day_text(scope.start(year))))
        .when(kind == "closing", F.concat(F.lit("SOLDE AU "), day_text(scope.end(year)))).otherwise(F.col("label")),
        "doc_type": F.when(kind == "subtotal", french_month(F.col("month")))
        .when(kind == "total", F.concat(F.col("n_lines").cast("string"), F.lit(" ligne(s)")))
        .when(kind == "closing", F.lit("SOLDE")).otherwise(F.col("doc_type")),
        "posting_date": F.when(kind == "subtotal", F.lit("Sous-Total")).when(kind == "total", F.lit("TOTAL")).otherwise(day_text(F.col("posting_date"))),
        "debit": rounded_magnitude_text(F.col("debit")),
        "credit": rounded_magnitude_text(F.col("credit")),
        "balance": format_partner_balance(F.col("balance")),
    }
    printed = rows.join(tables.dim(blocks, "partner_lines"), [*K, "partner"], "left").withColumns(cells)
    return present_columns(printed.select(*PARTNER_LEDGER_HEADERS, "report_year"), PARTNER_LEDGER_HEADERS)


def present_columns(df: DataFrame, headers: dict[str, str] = LEDGER_HEADERS) -> DataFrame:
    """Rename the known columns to their French headers; other columns keep their names."""
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def apply_layout(df: DataFrame, layout_name: str | None) -> DataFrame:
    """Relabel, then drop excluded labels; an unknown or missing layout means 'default'."""
    layout = LAYOUTS.get(layout_name or "default", LAYOUTS["default"])
    renamed = df.withColumnsRenamed({k: v for k, v in layout.relabel.items() if k in df.columns})
    return renamed.drop(*[c for c in layout.excluded if c in renamed.columns])
