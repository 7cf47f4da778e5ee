"""Language identification, the quality model and the quality rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from balancebook.llm import language_id, quality_model, quality_rules
from tests.conftest import tables_dir

# Made-up syllables that stand in for two languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "né"], "bb": ["sch", "er", "ung", "ab", "ß"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    odd = [(200, None, "aa"), (201, "", None), (202, "12 345 !!", None), (203, "Kalo, MITU-kaka.", None), (204, "q" * 5000 + " x" * 5000, None), (None, "schungab er", None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    got = language_id.languages(df, F.col("doc_id") < 120).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == lang and by_id[i].accepted for i, _, lang in rows)
    assert [(by_id[i].lang_pred, by_id[i].score, by_id[i].accepted) for i in (200, 201, 202)] == [("und", 0.0, False)] * 3
    assert by_id[203].lang_pred == "aa" and by_id[None].lang_pred == "bb" and not by_id[204].accepted
    assert all(0 <= r.score <= 1 for r in got)
    untaught = language_id.languages(df, F.lit(False)).collect()
    assert {(r.lang_pred, r.accepted) for r in untaught} == {("und", False)}
    assert language_id.languages(df.limit(0), F.lit(True)).count() == 0


def test_a_language_with_one_labelled_text_accepts_others(spark):
    rng = random.Random(12)
    rows = [(i, _text(rng, "aa", 60), "aa") for i in range(40)] + [(100 + i, _text(rng, "bb", 60), "bb") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.languages(df, F.col("doc_id") <= 100).collect()
    assert all(r.lang_pred == r.lang and r.accepted for r in got)


def test_one_text_does_not_set_the_limit_of_its_language(spark):
    rows = [("aa", "aa", 1.0 + i % 2 / 10, 100.0) for i in range(4000)]
    odd = [("aa", "bb", 9.0, 100.0), ("aa", "aa", 8.0, 100.0)]
    schema = "lang string, lang_pred string, entropy double, size double"
    mean, spread = language_id.entropy_limits(spark.createDataFrame(rows + odd, schema))["aa"]
    assert abs(mean - 1.05) < 0.01 and 0.9 < spread < 1.1


def test_next_character_probabilities_sum_to_one(spark):
    df = spark.createDataFrame([("abab aba ba", "aa"), ("bca cab", "bb")], "text string, lang string")
    models = language_id.learned_models(language_id.gram_counts(df).toPandas())
    for before in ("  a", " ab", "zzz"):
        codes = np.array([[ord(x) for x in before + c] for c in "abc "], np.uint32)
        assert (np.exp(models.log_probabilities(codes)).sum(axis=0) <= 1.001).all()
        assert (np.exp(models.log_probabilities(codes)).sum(axis=0) >= 0.7).all()  # the rest is for unseen characters


def test_quality_model_ranks_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: _text(rng, "aa", rng.randint(20, 60)).capitalize() + "."
    bad = lambda: _text(rng, "aa", rng.randint(20, 60)).replace(" ", "### ")  # made-up junk
    rows = [(i, good() if i % 3 else bad()) for i in range(300)] + [(300, None), (301, ""), (None, good())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    got = quality_model.quality_scores(docs, labels, F.col("doc_id") < 200).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score, r.doc_id % 3 > 0) for r in got if r.doc_id and 200 <= r.doc_id < 300]
    assert min(s for s, y in held if y) > max(s for s, y in held if not y)
    assert {r.score for r in quality_model.quality_scores(docs, labels, F.lit(False)).collect()} == {0.5}


def test_machine_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    size = quality_model.WORD_BUCKETS + quality_model.STATISTICS
    machine = quality_model.FactorisationMachine(0.1, rng.normal(0, 0.1, size), rng.normal(0, 0.2, (size, 8)),
                                                 np.zeros(quality_model.STATISTICS), np.ones(quality_model.STATISTICS))
    buckets, statistics = quality_model.features(b"Some words, some more words!\n12 34")
    x = np.zeros(size)
    x[buckets] = 1 / np.sqrt(len(buckets))
    x[quality_model.WORD_BUCKETS :] = machine.standard(statistics)
    used = np.flatnonzero(x)
    raw = machine.bias + machine.weights @ x
    raw += sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for n, i in enumerate(used) for j in used[n + 1 :])
    assert abs(machine.score(buckets, statistics) - 1 / (1 + np.exp(-raw))) < 1e-9


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_statistics_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", "\n \n", "a b c d e a b c d e", "x " * 9, "x " * 11, "l\nl\n\nl", "a b   c\x0bd", "#*$%&|<>", "a b c d e f " * 400]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = quality_rules.judged(df.withColumn("n_words", F.lit(0))).collect()
    assert len(got) == len(texts)
    for r in got:
        n, *_, repeated = want = _statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.kept and r.base_failed)
    assert quality_rules.judged(df.limit(0)).count() == 0


def test_rules_reject_outliers_of_their_own_kind_only(spark):
    rng = random.Random(8)
    rows = [(i, _text(rng, lang, 80), lang, "s") for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(500 + i, _text(rng, "aa", 80).replace(" ", "&&& "), "aa", "s") for i in range(9)]  # made-up junk
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judged(df).where("kept").collect()} == set(range(120))
    assert {r.doc_id for r in quality_rules.passing(df).collect()} == set(range(120))


def test_rules_reject_junk_that_is_two_fifths_of_a_source(spark):
    rng = random.Random(9)
    texts = [_text(rng, "aa", 80) for _ in range(200)]
    rows = [(i, t.replace(" ", "&&& ") if i % 5 < 2 else t, "aa", "s") for i, t in enumerate(texts)]  # made-up junk
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judged(df).where("kept").collect()} == {i for i in range(200) if i % 5 >= 2}


def test_rules_judge_small_sources_by_their_language_and_small_languages_by_all(spark):
    rng = random.Random(10)
    rows = [(i, _text(rng, "aa", 80), "aa", "large") for i in range(60)]
    rows += [(100 + i, _text(rng, "aa", 80), lang, f"s{i}") for i, lang in enumerate(["aa", "cc", None] * 3)]
    rows += [(200 + i, _text(rng, "aa", 80).replace(" ", "&&& "), lang, f"t{i}") for i, lang in enumerate(["aa", "cc", None])]  # made-up junk
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality_rules.judged(df).collect()
    assert len(got) == len(rows) and {r.doc_id for r in got if r.kept} == {i for i, *_ in rows if i < 200}


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").where("lang is not null")
    found = language_id.languages(docs, F.col("doc_id") % 2 == 0).where("doc_id % 2 = 1 and length(text) > 50")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_labelled_sample_has_the_lowest_draws_of_each_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LABELLED_DOCS", 100)
    rows = [(i, f"text {i}", "a" if i % 9 else "b") for i in range(5000)] + [(9000, "few", "c"), (9001, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    lowest = {}
    for r in docs.where("lang is not null").select("text", "lang", F.xxhash64("doc_id").alias("draw")).orderBy("draw").collect():
        lowest.setdefault(r.lang, []).append(r.text)
    want = sorted((t, lang) for lang, texts in lowest.items() for t in texts[:100])
    assert sorted(map(tuple, language_id.labelled_sample(docs, F.lit(True)).collect())) == want
