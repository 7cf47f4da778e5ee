"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from balancebook.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    holding = Counter(w for _, c in counts for w in c)
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = set()
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            s = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(_terms(text)) if w in c
            )
            if s > 0:
                scores.append((-s, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(3000)] + ["Été", "naïve", "ÉTÉ", "x_y", "a1b2"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(700)]
    docs += [(i, docs[5][1]) for i in range(700, 760)]  # copies: ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, docs[5][1]), (2003, "w1 " * 30_000)]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(30)]
    items += [("copy", docs[5][1]), ("copy", docs[5][1]), ("none", None), ("unknown", "zzz qqq"), ("common", "w1 w2 W1")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_scoring_every_document(spark, rows, monkeypatch, small):
    docs, items = rows
    if small:  # many blocks of queries
        monkeypatch.setattr(lexical, "BLOCK_BYTES", 1500)
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("own")).repartition(3)
    q = spark.createDataFrame(items, "item_id string, text string").withColumn("rank", F.lit(0))
    got = [tuple(r) for r in lexical.ranked(d, q, 7).collect()]
    assert len(got) == len(set(got)) and set(got) == _ranked(docs, items, 7)


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    q = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical.ranked(d.limit(0), q).count() == 0
    assert lexical.ranked(d, q.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical.ranked(d, q).collect()] == [("q", 1, 1)]
