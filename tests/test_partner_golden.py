"""Vendor ledger and balance on hand-worked, made-up partner rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from balancebook.plans import ledgers, presentation
from balancebook.sources.tables import LedgerTables
from tests.golden import PARTNER_LINES_SCHEMA, PARTNER_OPENINGS_SCHEMA

FILE = "ALL_VENDORS_TRANSACTIONS/C01/2024/bp.xlsx"
OPEN = "VENDORS INITIAL BALANCE/Initial Balance C01 2024.xlsx"


def _tables(spark):
    openings = [
        ("C01", 2024, "vendor", "V1", "Fournisseur Un", Decimal("-100.25"), OPEN),
        ("C01", 2024, "vendor", "V1", "FOURNISSEUR UN ", Decimal("-100.25"), OPEN),  # listed twice, another name
        ("C01", 2024, "vendor", "V1", "Fournisseur Un", Decimal("-100.25"), OPEN),  # exact repeat, counted once
        ("C01", 2024, "vendor", "V2", "Fournisseur Deux", Decimal("40.00"), OPEN),  # never posts
    ]
    lines = [
        (1, "V1", date(2024, 1, 5), "50.10", "Facture", None),
        (2, "V1", date(2024, 1, 20), "-30.00", None, "REF2"),
        (3, "V1", date(2024, 3, 1), "10.00", None, None),
        (4, "V3", date(2024, 2, 1), "99.00", "Absent des soldes", None),  # not in the openings
    ]
    rows = [
        (seq, "vendor", "C01", "Compagnie Une", 2024, d, d, p, "name", "401100", Decimal(a), f"D{seq}", None,
         Decimal(a), ref, text, "G1", "Banque", "KZ", "Paiement", 2024, FILE, seq + 1)
        for seq, p, d, a, text, ref in lines
    ]
    return LedgerTables.from_frames(
        spark,
        partner_lines=spark.createDataFrame(rows, PARTNER_LINES_SCHEMA),
        partner_openings=spark.createDataFrame(openings, PARTNER_OPENINGS_SCHEMA),
    )


def test_vendor_ledger(spark):
    rows = ledgers.partner_ledger(_tables(spark), "vendor").orderBy("partner", "row_no").collect()
    assert {r.partner for r in rows} == {"V1"}
    got = [(r.row_no, r.row_kind, r.month, r.label, r.debit, r.credit, r.balance) for r in rows]
    D = Decimal
    assert got == [
        (1, "opening", None, None, None, None, D("-200.50")),
        (2, "line", None, "Facture", D("50.10"), D("0.00"), D("-150.40")),
        (3, "line", None, "REF2", D("0.00"), D("30.00"), D("-180.40")),
        (4, "subtotal", 1, None, D("50.10"), D("30.00"), D("-180.40")),
        (5, "line", None, "", D("10.00"), D("0.00"), D("-170.40")),
        (6, "subtotal", 3, None, D("10.00"), D("0.00"), D("-170.40")),
        (7, "total", None, None, D("60.10"), D("30.00"), D("-170.40")),
        (8, "closing", None, None, None, None, D("-170.40")),
    ]


def test_printed_vendor_ledger(spark):
    printed = presentation.printed_partner_ledger(_tables(spark), "vendor")
    assert printed.columns == [
        "Code Entreprise", "Nom Entreprise", "Année Fiscale", "Date", "Type de pièce", "Désignation Type de pièce", "Pièce", "Référence",
        "Débit", "Crédit", "Solde", "Libellé", "Contrepartie IFRS", "Contrepartie IFRS Desc", "partner", "Ligne", "report_year"]
    rows = printed.orderBy("Ligne").collect()
    assert [tuple(r)[3:5] + tuple(r)[8:12] for r in rows] == [
        ("01/01/2024", None, None, None, "C 200", "REPORT AU 01/01/2024"),
        ("05/01/2024", "KZ", "50", "0", "C 150", "Facture"),
        ("20/01/2024", "KZ", "0", "30", "C 180", "REF2"),
        ("Sous-Total", "Janvier", "50", "30", "C 180", None),
        ("01/03/2024", "KZ", "10", "0", "C 170", ""),
        ("Sous-Total", "Mars", "10", "0", "C 170", None),
        ("TOTAL", "3 ligne(s)", "60", "30", "C 170", None),
        ("31/12/2024", "SOLDE", None, None, "C 170", "SOLDE AU 31/12/2024")]
    assert tuple(rows[1])[:3] == ("C01", "Compagnie Une", "2024") and tuple(rows[1])[12:14] == ("G1", "Banque")
    assert rows[0]["Nom Entreprise"] == rows[-1]["Nom Entreprise"] == "Compagnie Une"
