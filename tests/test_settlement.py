"""Payments matched with invoices, against settling them one by one. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import deque
from datetime import date, timedelta
from decimal import Decimal

import pytest

from balancebook import LedgerTables
from balancebook.plans.settlement import match_payments
from tests.test_reviews import partner_tables


def settled_one_by_one(kind, opening, lines):
    """(debit line, credit line, amount, days) from two queues, oldest first."""
    items = [(None, None, opening), *((seq, day, amount) for day, seq, amount in sorted((d, s, a) for s, d, a in lines))]
    debits, credits = (deque([seq, day, abs(a)] for seq, day, a in items if a * sign > 0) for sign in (1, -1))
    out = set()
    while debits and credits:
        d, c = debits[0], credits[0]
        amount = min(d[2], c[2])
        days = None if d[1] is None or c[1] is None else (c[1] - d[1]).days * (1 if kind == "customer" else -1)
        out.add((d[0], c[0], amount, days))
        for queue in (debits, credits):
            queue[0][2] -= amount
            if not queue[0][2]:
                queue.popleft()
    return out


@pytest.mark.parametrize("bits", [2, 20])  # parts of four places, and one part for nearly all
def test_oldest_credits_settle_oldest_debits(spark, bits):
    draw = random.Random(7)
    cases, lines, seq = {}, [], 0
    for n in range(12):
        kind, partner = ("customer", "vendor")[n % 2], str(n)
        own = []
        for _ in range(draw.randrange(1, 25)):
            seq += 1
            amount = Decimal(draw.choice([-1, 1]) * draw.choice([0, 1, 1, 2, 3, 10_000_000_050])) / 100
            own.append((seq, date(2024, 1, 1) + timedelta(draw.randrange(6)), amount))
        cases[kind, partner] = (Decimal(draw.choice([0, -2, 5])), own)
        lines += [(s, kind, partner, day, amount, "4") for s, day, amount in own]
    openings = [(kind, partner, total) for (kind, partner), (total, _) in cases.items()] + [("vendor", "without lines", 5)]
    found = match_payments(LedgerTables.from_frames(spark, **partner_tables(spark, openings, lines)), bits=bits).collect()
    got = {key: set() for key in cases}
    for r in found:
        got[r.partner_type, r.partner].add((r.debit_seq, r.credit_seq, r.amount, r.days))
    assert got == {(kind, p): settled_one_by_one(kind, *case) for (kind, p), case in cases.items()}
    assert len(found) == sum(map(len, got.values())) > 20
