"""Hand-worked cases of journals, statements, aged balances and reviews. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from balancebook import LedgerTables, Scope
from balancebook.plans import balances, cash, journals, reconcile
from balancebook.sources.copies import copied_extracts
from tests.golden import (
    JOURNAL_SCHEMA,
    OPENING_SCHEMA,
    PARTNER_LINES_SCHEMA,
    PARTNER_OPENINGS_SCHEMA,
    D,
    opening_rows,
    tables,
)

FILE = "ALL_TRANSACTIONS/C01/{}/{}.xlsx"


def journal(spark, rows):
    """Journal lines from (line_seq, date, document, account, amount, document type[, file name[, year]])."""
    full = []
    for seq, day, document, account, amount, kind, *rest in rows:
        name, year = [*rest, *["a", day.year][len(rest):]]
        full.append((seq, "C01", "One", year, "G1", "G1 name", account, day, document, D(amount), f"text {seq}", None, kind, None,
                     "Name", day, "10:00:00", "U1", year, FILE.format(year, name), seq))
    return spark.createDataFrame(full, JOURNAL_SCHEMA)


def partner_tables(spark, openings, lines):
    rows = [(seq, kind, "C01", "One", 2024, day, day, partner, "P", account, None, "D", None, D(amount), None, None, None, None, "DR", "N",
             2024, f"ALL_{kind}/C01/2024/p.xlsx", seq) for seq, kind, partner, day, amount, account in lines]
    return {
        "partner_lines": spark.createDataFrame(rows, PARTNER_LINES_SCHEMA),
        "partner_openings": spark.createDataFrame([("C01", 2024, kind, p, "P", D(t), "f") for kind, p, t in openings], PARTNER_OPENINGS_SCHEMA),
    }


def amounts(row, *names):
    return tuple(float(row[n]) for n in names)


def test_invoices_are_listed_by_day_document_and_line(spark):
    lines = journal(spark, [
        (1, date(2024, 3, 2), "B", "601100", "10.90", "KR"), (2, date(2024, 3, 2), "A", "401100", "-10", "KR"),
        (3, date(2024, 3, 2), None, None, "5", "KR"), (4, date(2024, 1, 9), "C", "601100", "7", "KR"), (5, date(2024, 3, 2), "A", "401100", "-10", "KR"),
        (6, date(2024, 1, 9), "D", "701100", "-3", "DR"), (7, date(2024, 1, 9), "E", "601100", "9", "KR "), (8, date(2024, 1, 9), "F", "601100", "9", None),
    ])
    for bits in (0, 20):  # one line per chunk, and all lines of a document in one
        rows = journals.purchase_sales_journals(lines, chunk_bits=bits).orderBy("journal", "row_no").collect()
        assert [(r.journal, r.row_no, r.row_kind, r.month, r.line_seq) for r in rows] == [
            ("achats", 1, "line", 1, 4), ("achats", 2, "subtotal", 1, None), ("achats", 3, "line", 3, 3), ("achats", 4, "line", 3, 2),
            ("achats", 5, "line", 3, 5), ("achats", 6, "line", 3, 1), ("achats", 7, "subtotal", 3, None), ("achats", 8, "total", None, None),
            ("ventes", 1, "line", 1, 6), ("ventes", 2, "subtotal", 1, None), ("ventes", 3, "total", None, None)]
        assert amounts(rows[6], "debit", "credit") == (15, 20) and amounts(rows[7], "debit", "credit") == (22, 20)
    assert journals.purchase_sales_journals(lines, Scope(2, 12)).count() == 6


def test_control_accounts_are_compared_with_cents(spark):
    lines = journal(spark, [
        (1, date(2024, 1, 5), "A", "411100", "10.90", "DR"), (2, date(2024, 1, 6), "A", "411100", "-4", "DR"), (3, date(2024, 1, 6), "A", "601100", "4", "DR"),
        (4, date(2024, 2, 6), "A", "401100", None, "DR"), (5, date(2023, 2, 6), "A", "401100", "1", "DR", "a", 2024)])
    frames = partner_tables(spark, [], [(1, "customer", "1", date(2024, 1, 7), "10.50", "411100"), (2, "vendor", "2", date(2024, 3, 7), "-2", "401100"),
                                        (3, "vendor", None, date(2024, 4, 7), "-2", "401100"), (4, "vendor", "2", date(2024, 4, 7), "-2", None)])
    rows = reconcile.reconcile_control_accounts(LedgerTables.from_frames(spark, journal_lines=lines, **frames)).collect()
    got = {(r.account, r.month): amounts(r, "general_debit", "general_credit", "partner_debit", "partner_credit", "difference") for r in rows}
    assert got == {("411100", 1): (10.9, 4, 10.5, 0, -3.6), ("401100", 2): (0, 0, 0, 0, 0), ("401100", 3): (0, 0, 0, 2, 2)}


def two_years(spark):
    """The hand-worked year 2024, then 2025 with one sale, one charge and changed openings."""
    first = tables(spark)
    openings = [
        ("C01", 2025, seq, g, g, account, account, D(debit), D(credit), "f")
        for seq, g, account, debit, credit in [(1, "G100", "101000", None, 5000), (2, "G410", "411101", 900, None), (3, "G520", "521001", 7900, None),
                                               (4, "G101", "102000", 1, None), (5, "G601", "601100", 3, None)]
    ]
    lines = journal(spark, [(11, date(2025, 1, 5), "A", "601100", 40, "SA"), (12, date(2025, 1, 5), "A", "521001", -40, "SA")])
    return LedgerTables.from_frames(
        spark, journal_lines=first.journal_lines.unionByName(lines), account_chart=first.account_chart,
        opening_balances=spark.createDataFrame(opening_rows() + openings, OPENING_SCHEMA),
    )


def test_copies_hold_the_same_lines_in_any_order(spark):
    day = date(2024, 1, 5)
    a = [("D1", "411100", "10.50"), ("D1", "411100", "10.50"), (None, None, None), ("D2", "601100", -4)]
    files = {
        "a": a, "a - Copie": a[::-1], "repeated otherwise": [a[0], a[2], a[2], a[3]], "zero for null": [*a[:2], (None, None, 0), a[3]], "longer": [*a, a[3]],
    }
    rows = [(seq, day, d, account, amount, "SA", name) for seq, (name, d, account, amount) in enumerate(((n, *x) for n, f in files.items() for x in f), 1)]
    elsewhere = [(100 + i, day, d, account, amount, "SA", "a", 2025) for i, (d, account, amount) in enumerate(a)]
    found = copied_extracts(journal(spark, rows + elsewhere)).collect()
    assert [tuple(r) for r in found] == [(FILE.format(2024, "a - Copie"), FILE.format(2024, "a"), 4, Decimal("21.00"), Decimal("4.00"))]


def test_other_lines_of_a_document_explain_bank_movements(spark):
    lines = journal(spark, [
        (1, date(2024, 1, 5), "A", "521001", 100, "SA"), (2, date(2024, 1, 5), "A", "701100", -90, "SA"), (3, date(2024, 1, 5), "A", "411101", -4, "SA"),
        (4, date(2024, 2, 5), "B", "521001", -30, "SA"), (5, date(2024, 3, 1), "B", "601100", 30, "SA"), (6, date(2024, 2, 5), None, "521001", 5, "SA"),
        (7, date(2024, 2, 5), None, "601100", -5, "SA"), (8, date(2024, 2, 5), "C", "601100", 7, "SA")])
    base = tables(spark)
    t = LedgerTables.from_frames(spark, journal_lines=lines, account_chart=base.account_chart, bank_codes=base.bank_codes)
    assert {(r.month, r.row_kind, r.code, r.name): amounts(r, "inflow", "outflow", "net") for r in cash.cash_flow(t).collect()} == {
        (1, "flow", "70", "Ventes"): (90, 0, 90), (1, "flow", "41", "Clients"): (4, 0, 4), (1, "total", None, None): (100, 0, 100),
        (1, "unexplained", None, None): (6, 0, 6), (2, "total", None, None): (5, 30, -25), (2, "unexplained", None, None): (0, 25, -25),
        (3, "flow", "60", None): (0, 30, -30), (3, "total", None, None): (0, 0, 0), (3, "unexplained", None, None): (30, 0, 30)}
