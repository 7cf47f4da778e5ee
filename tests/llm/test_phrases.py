"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from balancebook.llm import phrases


def _collocations(rows, min_count, best):
    counts = {}
    for _, lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                c.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, c in counts.items():
        found = []
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(n for p, n in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["New", "york", "the", "of", "été", "ÉTÉ", "a b", "x\x00y", "-"] + [f"w{i}" for i in range(150)]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda: "".join(w + rng.choice([" ", " ", " ", " ", "\t", ", ", ".", "\n", "  "]) for w in rng.choices(words, weights, k=rng.randint(0, 80)))
    out = [(i, rng.choice(["en", "en", "en", "fr", None]), text()) for i in range(600)]
    # Seldom words that only stand in documents outside the sample, in phrases that the passes must still find.
    return out + [(10_000 + i, "en", "seldom seen thing. New york city") for i in range(12)] + [(3, "en", None), (None, None, ""), (7, "de", "?")]


@pytest.mark.parametrize("flush", [4_000_000, 900])
def test_phrases_equal_counting_all(spark, rows, monkeypatch, flush):
    monkeypatch.setattr(phrases, "FLUSH_WORDS", flush)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("n", F.lit("own")).repartition(3)
    want = _collocations(rows, 10, 60)
    assert len(want) > 100 and any(r[2] == "seldom seen thing" for r in want)
    assert sorted(tuple(r) for r in phrases.collocations(docs, best=60).collect()) == sorted(want)


def test_border_failures_lead_to_further_passes(spark, rows, monkeypatch):
    passes = []
    counted = phrases.phrase_counts
    monkeypatch.setattr(phrases, "phrase_counts", lambda *a, **k: passes.append(a) or counted(*a, **k))
    monkeypatch.setattr(phrases, "SAMPLE_PARTS", 1000)  # hardly any document: the sample proposes next to nothing
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert sorted(tuple(r) for r in phrases.collocations(docs, best=60).collect()) == sorted(_collocations(rows, 10, 60))
    assert len(passes) > 2


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(1, 10**13), rng.randrange(10**13, 10**15), rng.randrange(10**13, 10**15)) for _ in range(200)]
    rows += [(3, 9, 1), (10**13, 10**13, 10**13)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(phrases.cut_score("a", "l", "r")).collect()
    assert [r[0] for r in got] == [10**6 * a * a // (l * r) for a, l, r in rows]


def test_many_words_in_one_task():
    import numpy as np

    columns = [np.array([1 << 22, 5, 1 << 22]), np.array([7, 1 << 22, 7]), np.array([3, 3, 3])]
    found, n = phrases._distinct(columns, 1 << 22)
    assert [tuple(map(int, x)) for x in zip(*found, n, strict=True)] == [(5, 1 << 22, 3, 1), (1 << 22, 7, 3, 2)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.collocations(docs).count() == 0
