"""Printed forms: print dates, layouts and headers, on the hand-worked ledger (made-up rows)."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from balancebook.functions.formatting import french_print_date
from balancebook.plans import presentation
from balancebook.sources.scans import JOURNAL_LINE_COLUMNS, select_columns
from tests.golden import tables


def test_french_print_date(spark):
    df = spark.createDataFrame([(date(2024, 2, 9),), (date(2024, 7, 14),)], "d date")
    assert [r[0] for r in df.select(french_print_date(F.col("d"))).collect()] == ["09-Fev-2024", "14-Juil-2024"]


def test_select_columns_rejects_a_missing_column(spark):
    golden = tables(spark)
    assert select_columns(golden.journal_lines).columns == JOURNAL_LINE_COLUMNS
    with pytest.raises(ValueError, match="user_id"):
        select_columns(golden.journal_lines.drop("user_id"))


def test_printed_ledger_and_layouts(spark):
    golden = tables(spark)
    printed = presentation.printed_general_ledger(golden)
    assert "Compte SYSCOHADA" in printed.columns and "Compte IFRS" in printed.columns
    rows = printed.where("`Compte SYSCOHADA` = '411101'").orderBy("Ligne").collect()
    assert [r["Date"] for r in rows] == ["01/01/2024", "10/01/2024", "31/01/2024", "Sous-Total", "29/02/2024", "Sous-Total", "TOTAL", "31/12/2024"]
    assert rows[0]["Libellé"] == "REPORT AU 01/01/2024" and rows[-1]["Libellé"] == "SOLDE AU 31/12/2024"
    assert rows[3]["Type de pièce"] == "Janvier" and rows[-1]["Type de pièce"] == "SOLDE"
    assert rows[-2]["Type de pièce"] == "3 ligne(s)"
    assert printed.columns[:8] == [
        "Code Entreprise", "Nom Entreprise", "Année Fiscale", "Compte SYSCOHADA", "Compte SYSCOHADA Desc", "Compte IFRS",
        "Desc Compte IFRS", "Date",
    ]
    assert printed.columns[-2:] == ["Ligne", "report_year"]
    assert [r["Solde"] for r in rows] == ["D 1 500", "D 4 000", "C 0", "C 0", "D 1 000", "D 1 000", "D 1 000", "D 1 000"]
    # opening and closing rows show the group account of the block's first line
    assert rows[0]["Compte IFRS"] == "G410" and rows[-1]["Compte IFRS"] == "G410"
    inactive = printed.where("`Compte SYSCOHADA` = '101000'").orderBy("Ligne").collect()
    assert [r["Compte IFRS"] for r in inactive] == ["G100", None, "G100"]
    assert inactive[1]["Type de pièce"] == "0 ligne(s)"
    civ = presentation.apply_layout(printed, "CIV_LAYOUT")
    assert "Compte Général" in civ.columns and "Compte SYSCOHADA" not in civ.columns
    for dropped in ("Compte IFRS", "Desc Compte IFRS", "Date de Saisie", "Heure de Saisie", "Utilisateur SAP", "Contrepartie IFRS"):
        assert dropped not in civ.columns
    assert presentation.apply_layout(printed, "no such layout").columns == printed.columns
    assert presentation.apply_layout(printed, None).columns == printed.columns
