"""Laws between reports, and brute-force checks of jobs whose result SQL cannot state."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from balancebook import LedgerTables, Scope, jobs
from balancebook.plans import balances, ledgers
from balancebook.sources.listings import input_set_columns, source_fingerprints
from tests.conftest import tables_dir

K = ["company_code", "report_year"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_ledger_closing_equals_trial_balance_net(spark, folder):
    t = LedgerTables(spark, folder)
    closing = ledgers.general_ledger(t).where("row_kind = 'closing'").select(*K, "account", "balance")
    tb = balances.trial_balance(t).where("row_kind = 'account'").select(
        *K, F.col("code").alias("account"), (F.col("close_debit") - F.col("close_credit")).alias("net")
    )
    mismatched = closing.join(tb, [*K, "account"], "full_outer").where(~F.col("balance").eqNullSafe(F.col("net")))
    assert mismatched.count() == 0


def test_monthly_subtotals_add_up_to_totals(spark, folder):
    gl = ledgers.general_ledger(LedgerTables(spark, folder))
    sub = gl.where("row_kind = 'subtotal'").groupBy(*K, "account").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    tot = gl.where("row_kind = 'total'").select(*K, "account", "debit", "credit")
    joined = tot.join(sub, [*K, "account"], "left")
    bad = joined.where((F.coalesce("d", F.lit(0)) != F.col("debit")) | (F.coalesce("c", F.lit(0)) != F.col("credit")))
    assert bad.count() == 0


def test_ledger_rows_are_numbered_without_gaps(spark, folder):
    gl = ledgers.general_ledger(LedgerTables(spark, folder))
    per_block = gl.groupBy(*K, "account").agg(F.count("*").alias("n"), F.min("row_no").alias("lo"), F.max("row_no").alias("hi"),
                                              F.countDistinct("row_no").alias("d"))
    assert per_block.where("lo != 1 or hi != n or d != n").count() == 0


def test_rollups_add_up(spark, folder):
    tb = balances.trial_balance(LedgerTables(spark, folder))
    measures = ["open_debit", "open_credit", "move_debit", "move_credit", "close_debit", "close_credit"]
    prefixes = tb.where("row_kind = 'prefix'").groupBy(*K, F.substring("code", 1, 1).alias("code")).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    classes = tb.where("row_kind = 'class'").select(*K, "code", *measures)
    assert prefixes.exceptAll(classes).count() == 0 and classes.exceptAll(prefixes).count() == 0
    class_sums = classes.groupBy(*K).agg(*[F.sum(m).alias(m) for m in measures])
    totals = tb.where("row_kind = 'total'").select(*K, *measures)
    assert class_sums.exceptAll(totals).count() == 0
    sections = tb.where("row_kind = 'section'").groupBy(*K).agg(*[F.sum(m).alias(m) for m in measures])
    assert sections.exceptAll(totals).count() == 0


def test_reports_do_not_depend_on_input_partitioning(spark, folder):
    t = LedgerTables(spark, folder)
    shuffled = LedgerTables.from_frames(
        spark,
        journal_lines=t.journal_lines.repartition(7),
        opening_balances=t.opening_balances.repartition(3),
        account_chart=t.account_chart,
        bank_codes=t.bank_codes,
    )
    for build in (balances.trial_balance, ledgers.general_ledger):
        a, b = build(t), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fingerprints_equal_exactly_when_file_sets_equal(spark, folder):
    listings = LedgerTables(spark, folder).file_listings
    fp = {(r.listed_at, r.tree, r.company_code, r.report_year): r.fingerprint for r in source_fingerprints(listings).collect()}
    sets = defaultdict(set)
    for r in listings.select("listed_at", "path", "modified_at", "size_bytes", *input_set_columns(F.col("path"))).collect():
        sets[(r.listed_at, r.tree, r.company_code, r.report_year)].add((r.path, r.modified_at, r.size_bytes))
    assert set(fp) == set(sets)
    keys = sorted(fp, key=str)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            assert (fp[a] == fp[b]) == (sets[a] == sets[b]), (a, b)


def test_union_keeps_every_row_with_unique_order(spark, folder):
    t = LedgerTables(spark, folder)
    union = jobs.union_extracts(spark, folder)
    landed = jobs.land_journal_extracts(spark, folder)
    assert union.count() == t.journal_lines.count() + landed.count()
    assert union.select("origin", "id").distinct().count() == union.count()


def test_month_range_reports_are_consistent(spark, folder):
    t = LedgerTables(spark, folder)
    q1 = balances.trial_balance(t, Scope(1, 3)).where("row_kind = 'total'").select(*K, "move_debit", "move_credit")
    moves = jobs.period_movements(spark, folder, 1, 3)
    spine = jobs.join_account_spine(spark, folder, 1, 3)
    in_spine = moves.join(spine.select(*K, "account"), [*K, "account"], "left_semi").groupBy(*K).agg(
        F.sum("move_debit").alias("move_debit"), F.sum("move_credit").alias("move_credit")
    )
    assert q1.exceptAll(in_spine).count() == 0
