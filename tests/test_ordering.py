"""The chunked running totals equal a plain window, including hot groups spread over many chunks."""

from __future__ import annotations

import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from balancebook.operators.ordering import positions, running_totals


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(100_000), n):
        # one hot key holds most rows; one key is null; dates repeat a lot
        key = rnd.choice(["HOT"] * 8 + ["a", "b", None])
        day = rnd.randint(1, 5)
        amount = Decimal(rnd.randint(-10_000, 10_000)) / 100
        rows.append((key, 2024, day, seq, amount))
    return rows


def test_running_totals_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, y int, day int, seq long, amount decimal(18,2)")
    w = Window.partitionBy("k", "y").orderBy("day", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select("seq", F.sum("amount").over(w).alias("run"), F.row_number().over(w).alias("pos"))
    got = running_totals(
        df, ["k", "y"], ["day", "seq"], {"run": F.col("amount"), "pos": F.lit(1).cast("bigint")},
        nullable_keys=["k"], chunk_bits=4,
    ).select("seq", "run", "pos")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_positions_without_keys_number_rows_globally(spark):
    rows = [(f"f{i % 7}", r) for i, r in enumerate(range(500))]
    df = spark.createDataFrame(rows, "file string, row int")
    got = positions(df, [], ["file", "row"], "n", chunk_bits=3).orderBy("file", "row").select("n").collect()
    assert [r.n for r in got] == list(range(1, 501))


def test_running_totals_survive_repartitioning(spark):
    df = spark.createDataFrame(_rows(800, seed=3), "k string, y int, day int, seq long, amount decimal(18,2)")
    a = running_totals(df, ["k", "y"], ["day", "seq"], {"run": F.col("amount")}, ["k"], 3).select("seq", "run")
    b = running_totals(df.repartition(13), ["k", "y"], ["day", "seq"], {"run": F.col("amount")}, ["k"], 3).select("seq", "run")
    assert sorted(a.collect()) == sorted(b.collect())


_row = st.tuples(
    st.sampled_from(["HOT", "HOT", "HOT", "a", None]),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=-500, max_value=500),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, min_size=1, max_size=60), st.integers(min_value=0, max_value=3), st.randoms(use_true_random=False))
def test_running_totals_property(spark, rows, chunk_bits, rnd):
    seqs = rnd.sample(range(1000), len(rows))
    data = [(k, 2024, day, seq, Decimal(amount)) for (k, day, amount), seq in zip(rows, seqs)]
    df = spark.createDataFrame(data, "k string, y int, day int, seq long, amount decimal(18,2)")
    got = running_totals(df, ["k", "y"], ["day", "seq"], {"run": F.col("amount")}, ["k"], chunk_bits)
    expected = {}
    for k, _, day, seq, amount in sorted(data, key=lambda r: (str(r[0]), r[2], r[3])):
        expected[seq] = expected.get(("acc", k), Decimal(0)) + amount
        expected[("acc", k)] = expected[seq]
    assert {r.seq: r.run for r in got.select("seq", "run").collect()} == {s: v for s, v in expected.items() if not isinstance(s, tuple)}
