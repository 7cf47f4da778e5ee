"""The hand-worked ledger of company C01, 2024 (made-up rows), checked figure by figure."""

from __future__ import annotations

from decimal import Decimal

import pytest

from balancebook import Scope
from balancebook.plans import balances, ledgers, presentation
from tests.golden import tables

M = ["open_debit", "open_credit", "move_debit", "move_credit", "cum_debit", "cum_credit", "close_debit", "close_credit"]


def _measures(row):
    return [int(row[m]) for m in M]


@pytest.fixture(scope="module")
def golden(spark):
    return tables(spark)


def test_trial_balance_figures(golden):
    rows = {(r.row_kind, r.code): r for r in balances.trial_balance(golden).collect()}
    expected = {
        ("account", "101000"): [0, 5000, 0, 0, 0, 5000, 0, 5000],
        ("account", "411101"): [1500, 0, 3500, 4000, 5000, 4000, 1000, 0],
        ("account", "419100"): [0, 400, 0, 0, 0, 400, 0, 400],
        ("prefix", "41"): [1500, 400, 3500, 4000, 5000, 4400, 1000, 400],
        ("class", "4"): [1500, 400, 3500, 4000, 5000, 4400, 1000, 400],
        ("account", "521001"): [3900, 0, 4000, 0, 7900, 0, 7900, 0],
        ("account", "701100"): [0, 0, 0, 3500, 0, 3500, 0, 3500],
        ("account", "901000"): [50, 0, 0, 0, 50, 0, 50, 0],
        ("section", "bilan"): [5450, 5400, 7500, 4000, 12950, 9400, 8950, 5400],
        ("section", "gestion"): [0, 0, 0, 3500, 0, 3500, 0, 3500],
        ("total", "all"): [5450, 5400, 7500, 7500, 12950, 12900, 8950, 8900],
    }
    for key, values in expected.items():
        assert _measures(rows[key]) == values, key
    assert rows[("prefix", "41")].label == "41-Clients"
    assert rows[("class", "9")].label == "9-Engagements"
    # 601100 has no opening row: its line is left out, so debits and credits differ
    assert ("account", "601100") not in rows


def test_trial_balance_row_order(golden):
    order = [(r.row_kind, r.code) for r in balances.trial_balance(golden).orderBy("row_no").collect()]
    assert order == [
        ("account", "101000"), ("prefix", "10"), ("class", "1"),
        ("account", "411101"), ("account", "419100"), ("prefix", "41"), ("class", "4"),
        ("account", "521001"), ("prefix", "52"), ("class", "5"),
        ("account", "701100"), ("prefix", "70"), ("class", "7"),
        ("account", "901000"), ("prefix", "90"), ("class", "9"),
        ("section", "bilan"), ("section", "gestion"), ("total", "all"),
    ]


def test_detail_keeps_unmapped_pair(golden):
    rows = balances.trial_balance_detail(golden).collect()
    assert len(rows) == 8
    unmapped = [r for r in rows if r.account == "OHADA VIDES"]
    assert len(unmapped) == 1 and unmapped[0].group_account == "G999"
    assert int(unmapped[0].open_debit) == 70 and int(unmapped[0].move_credit) == 0
    by_pair = {(r.account, r.group_account): r for r in rows}
    assert int(by_pair[("411101", "G410")].move_debit) == 2500
    assert int(by_pair[("411101", "G411")].move_debit) == 1000
    assert int(by_pair[("411101", "G410")].balance) == 1200 + 2500 - 4000


def test_formatted_ledger_of_411101(golden):
    gl = ledgers.general_ledger(golden).where("account = '411101'")
    texts = presentation.ledger_balance_texts(gl, gl.limit(0).withColumnRenamed("account", "partner"),
                                              gl.limit(0).withColumnRenamed("account", "partner"))
    amounts = presentation.ledger_amount_texts(gl)
    rows = gl.join(texts, ["company_code", "report_year", "account", "row_no"]).join(
        amounts, ["company_code", "report_year", "account", "row_no"]
    ).orderBy("row_no").collect()
    got = [(r.row_kind, r.debit_text, r.credit_text, r.balance_text, r.label, r.counter_account) for r in rows]
    assert got == [
        ("opening", None, None, "D 1 500", None, None),
        ("line", "2 500", "0", "D 4 000", "Facture 1", "701100"),
        ("line", "0", "4 000", "C 0", "Clients", "521001"),
        ("subtotal", "2 500", "4 000", "C 0", None, None),
        ("line", "1 000", "0", "D 1 000", "Facture 2", "701100"),
        ("subtotal", "1 000", "0", "D 1 000", None, None),
        ("total", "3 500", "4 000", "D 1 000", None, None),
        ("closing", None, None, "D 1 000", None, None),
    ]
    assert [r.month for r in rows if r.row_kind == "subtotal"] == [1, 2]
    assert [r.row_no for r in rows] == list(range(1, 9))


def test_inactive_account_has_three_rows(golden):
    rows = ledgers.general_ledger(golden).where("account = '101000'").orderBy("row_no").collect()
    assert [(r.row_kind, int(r.balance)) for r in rows] == [("opening", -5000), ("total", -5000), ("closing", -5000)]


def test_month_range_keeps_year_opening(golden):
    rows = {r.code: r for r in balances.trial_balance(golden, Scope(2, 2)).where("row_kind = 'account'").collect()}
    r = rows["411101"]
    assert int(r.open_debit) == 1500 and int(r.close_debit) == 2500


def test_months_without_lines_give_empty_reports(golden):
    assert balances.trial_balance(golden, Scope(6, 6)).count() == 0
    assert ledgers.general_ledger(golden, Scope(6, 6)).count() == 0


def test_bank_ledger_resolves_counterparties_among_banks_only(golden):
    rows = ledgers.general_ledger(golden, bank=True).where("row_kind = 'line'").collect()
    assert [(r.account, r.line_seq, r.counter_account) for r in rows] == [("521001", 3, None)]
    tb = balances.trial_balance(golden, bank=True).orderBy("row_no").collect()
    assert [(r.row_kind, r.code) for r in tb] == [
        ("account", "521001"), ("prefix", "52"), ("class", "5"), ("section", "bilan"), ("section", "gestion"), ("total", "all")
    ]


def test_amounts_are_truncated_to_whole_units(golden):
    rows = {r.code: r for r in balances.trial_balance(golden).where("row_kind = 'account'").collect()}
    assert rows["411101"].move_debit == Decimal("3500.00")
    assert rows["701100"].move_credit == Decimal("3500.00")


def test_unreported_postings_explain_the_gap(golden):
    from balancebook.plans.reconcile import unreported_postings

    rows = {(r.line_seq, r.reason) for r in unreported_postings(golden).collect()}
    assert rows == {(7, "not_in_opening"), (8, "no_account")}
    # with those two lines the trial balance's movements balance: 7,500 + 80 on each side
    total = [r for r in balances.trial_balance(golden).collect() if r.row_kind == "total"][0]
    assert int(total.move_debit) + 80 == int(total.move_credit) + 80 == 7580


def test_carry_forward_adds_earlier_months(golden):
    from balancebook.plans.reconcile import carry_forward_balances

    rows = {r.account: r for r in carry_forward_balances(golden, first_month=2).collect()}
    r = rows["411101"]
    assert (int(r.year_opening), int(r.earlier), int(r.opening_at_start)) == (1500, -1500, 0)
    same = {r.account: r for r in carry_forward_balances(golden, first_month=1).collect()}
    assert all(v.year_opening == v.opening_at_start and int(v.earlier) == 0 for v in same.values())


def test_consolidated_sheet_positions(golden):
    from pyspark.sql import functions as F

    sizes = ledgers.general_ledger(golden).groupBy("company_code", "report_year", "account").agg(F.count("*").alias("n_rows"))
    rows = {(r.sheet, r.account): (r.n_rows, r.start_row) for r in presentation.stack_ledgers(sizes).collect()}
    assert rows == {
        ("bilan", "101000"): (3, 1),
        ("bilan", "411101"): (8, 11),
        ("bilan", "419100"): (3, 26),
        ("bilan", "521001"): (5, 36),
        ("gestion", "701100"): (7, 1),
    }
