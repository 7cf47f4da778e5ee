"""Top-k search, near-copies and components against brute force on small rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from balancebook.llm import components, simhash, topk


def _connected(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("slice_bytes", [32 << 20, 3000])
def test_top_k_equals_brute_force_with_ties_and_broken_vectors(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(topk, "BROADCAST_BYTES", slice_bytes)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (5, 40))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.05, 40)).tolist()) for i in range(300)]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (302, None), (303, [None] * 40), (304, [math.nan] * 40), (None, rows[1][1]), (305, [])]
    df = spark.createDataFrame(rows, "id long, v array<double>").withColumn("score", F.lit("other")).repartition(5)
    got = {}
    for r in topk.top_k(df, "id", "v", F.col("id") % 10 == 0, k=7, scale=100).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(100 * np.array(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:7]
        want[q] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {q: sorted(v) for q, v in got.items()} == want


def test_top_k_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (5, [2.0]), (6, [1.0, 1.0])], "id long, v array<double>")
    assert [tuple(r) for r in topk.top_k(df, "id", "v", F.col("id") == 0).collect()] == [(0, 1, 5, 1024 * 2048)]
    assert topk.top_k(df.limit(0), "id", "v", F.col("id") == 0).count() == 0


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)] + [(2000, 2000)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _connected({n for a, b in links if a != b for n in (a, b)}, links[:-1])
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("group_rows", [20_000, 40])
def test_links_connect_all_fingerprints_within_the_radius(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    rng = random.Random(11)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:12]:  # chains and dense groups
        for _ in range(25 if centre % 2 else 5):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                centre ^= 1 << bit
            prints.add(centre)
    base = rng.getrandbits(64)
    prints |= {base ^ (1 << i) ^ (1 << j) for i, j in combinations(range(14), 2)}
    signed = sorted(simhash._signed(p) for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [tuple(r) for r in simhash.near_links(df, 4).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert _connected(signed, links) == _connected(signed, near)


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_on_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = [None, "", " \t\n", "one", "ONE", "one two three four five", "One Two\tthree\nfour five", "É a b c d", "é a b c d",
             long, long + " end", long.replace("w7 ", "x7 "), "one two three four five"]
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(22, texts[-1]), (None, "one")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    got = simhash.near_copies(df).collect()
    assert len(got) == len(rows)
    prints = {i: _plain_fingerprint(t) for i, t in rows if i is not None}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = _connected(prints, near)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}
    left = simhash.one_of_each(df).collect()
    assert sorted(r.doc_id for r in left if r.doc_id) == sorted(set(groups.values())) and len(left) == len(set(groups.values())) + 1
    assert simhash.near_copies(df.limit(0)).count() == 0


def test_different_texts_with_one_doc_id_each_stay(spark):
    texts = [" ".join(f"{x}{i}" for i in range(50)) for x in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (3, texts[2])]
    left = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, texts[0]), (1, texts[1]), (3, texts[2])]
