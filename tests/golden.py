"""A small hand-worked ledger (company C01, year 2024) built as DataFrames.

The rows are made up for the tests; expected figures are worked out by hand.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from balancebook.sources.tables import LedgerTables

JOURNAL_SCHEMA = (
    "line_seq long, company_code string, company_name string, fiscal_year int, group_account string, "
    "group_account_name string, account string, posting_date date, document_no string, amount decimal(18,2), "
    "text string, reference string, doc_type string, offset_account string, doc_type_name string, entry_date date, "
    "entry_time string, user_id string, report_year int, source_file string, source_row int"
)
OPENING_SCHEMA = (
    "company_code string, report_year int, line_seq int, group_account string, group_account_name string, "
    "account string, account_name string, debit decimal(18,2), credit decimal(18,2), source_file string"
)
PARTNER_LINES_SCHEMA = (
    "line_seq long, partner_type string, company_code string, company_name string, fiscal_year int, "
    "document_date date, posting_date date, partner string, partner_name string, account string, "
    "amount_lc decimal(18,2), document_no string, header_text string, amount decimal(18,2), reference string, "
    "text string, offset_account string, offset_account_name string, doc_type string, doc_type_name string, "
    "report_year int, source_file string, source_row int"
)
PARTNER_OPENINGS_SCHEMA = (
    "company_code string, report_year int, partner_type string, partner string, partner_name string, "
    "total decimal(18,2), source_file string"
)

FILE = "ALL_TRANSACTIONS/C01/2024/extract.xlsx"
OPEN_FILE = "INITIAL BALANCE/Initial Balance C01 2024.xlsx"


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def opening_rows():
    rows = [
        (1, "G100", "101000", "Capital", None, 5000),
        (2, "G410", "411101", "Clients", 1200, None),
        (3, "G411", "411101", "Clients bis", 300, None),
        (4, "G412", "419100", "Avances", None, -400),
        (5, "G520", "521001", "Banque", 3900, None),
        (6, "G700", "701100", "Ventes", None, 999),
        (7, "G900", "901000", "Engagements", 50, None),
        (8, "G999", None, None, 70, None),
    ]
    return [("C01", 2024, seq, ga, f"{ga} name", acc, name, D(d), D(c), OPEN_FILE) for seq, ga, acc, name, d, c in rows]


def journal_rows():
    rows = [
        (1, date(2024, 1, 10), "D1", "G410", "411101", "2500.90", "Facture 1", "R1", "G700"),
        (2, date(2024, 1, 10), "D1", "G700", "701100", "-2500.90", "", "R1", "G410"),
        (3, date(2024, 1, 31), "D2", "G520", "521001", "4000", None, "", "G410"),
        (4, date(2024, 1, 31), "D2", "G410", "411101", "-4000", None, None, "G520"),
        (5, date(2024, 2, 29), "D3", "G411", "411101", "1000", "Facture 2", None, "G700"),
        (6, date(2024, 2, 29), "D3", "G700", "701100", "-1000", "Facture 2", None, "G411"),
        (7, date(2024, 3, 5), "D4", "G600", "601100", "80", "Orphelin", None, "G999"),
        (8, date(2024, 3, 5), "D4", "G999", None, "-80", "Sans compte", None, "G600"),
    ]
    return [
        (seq, "C01", "Compagnie Une", 2024, ga, f"{ga} name", acc, d, doc, D(amt), text, ref, "SA", off,
         "Journal", d, "10:00:00", "U1", 2024, FILE, seq + 1)
        for seq, d, doc, ga, acc, amt, text, ref, off in rows
    ]


def tables(spark, bank_codes=("521001",)) -> LedgerTables:
    jl = spark.createDataFrame(journal_rows(), JOURNAL_SCHEMA)
    ob = spark.createDataFrame(opening_rows(), OPENING_SCHEMA)
    chart = spark.createDataFrame(
        [(1, "1", "Ressources"), (2, "10", "Capital"), (3, "4", "Tiers"), (4, "41", "Clients"), (5, "5", "Tresorerie"),
         (6, "52", "Banques"), (7, "7", "Produits"), (8, "70", "Ventes"), (9, "9", "Engagements")],
        "line_seq int, code string, name string",
    )
    banks = spark.createDataFrame([(b,) for b in bank_codes], "account string")
    return LedgerTables.from_frames(
        spark,
        journal_lines=jl,
        opening_balances=ob,
        account_chart=chart,
        bank_codes=banks,
        partner_lines=spark.createDataFrame([], PARTNER_LINES_SCHEMA),
        partner_openings=spark.createDataFrame([], PARTNER_OPENINGS_SCHEMA),
        companies=spark.createDataFrame([("C01", "Compagnie Une")], "company_code string, company_name string"),
    )
