"""Language identification with character language models.

One interpolated Kneser-Ney model of character 4-grams per language, learned
from labelled documents. N-grams are kept as sorted arrays of hashes with a row
of log probabilities for all languages, so that a text is scored for every
language at once. The language with the lowest cross-entropy per character wins.
A document is rejected if even that one is higher than what documents of the
language have; that limit is calibrated on all labelled documents.

Models see a text as lower-case words of letters, so each distinct word is scored
once per worker and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from balancebook.llm.storage import saved
from balancebook.llm.worker import kept

ORDER = 4
DISCOUNT = 0.75
LABELLED_DOCS = 1_000
RANKED_TIMES = 3  # rows ranked for each one wanted, on average
KNOWN_BYTES = 64 << 20  # memory for known words in each worker
# A document may lie as far above its language's usual cross-entropy as all but one in a thousand
# labelled documents do, times a margin for what the sample has not seen.
ACCEPTED_SHARE = 0.999
MARGIN = 2.0
# A model of few documents finds others of its language unlikely, the more so the fewer it has seen:
# this much, divided by the root of their number, is always accepted.
FEW_DOCS_SPREAD = 60.0
SHARPNESS = 20.0
UNKNOWN = "und"
FOUND = {"lang_pred": StringType(), "score": DoubleType(), "accepted": BooleanType()}


def _hashes(codes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of character codes."""
    out = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        out = (out + column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _rows_of(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted hash in a sorted table, -1 if it is not there."""
    if not len(table):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where(table[at] == wanted, at, -1)


@dataclass
class LanguageModels:
    """Models of all languages: per order, sorted n-gram and context hashes with a column for each language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability, in each language, of the last character of each row given those before it."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        for k in range(1, len(self.grams) + 1):
            at = _rows_of(self.grams[k - 1][0], _hashes(codes[:, -k:]))
            seen = at >= 0
            out[seen] = self.grams[k - 1][1][at[seen]]
            rest = np.flatnonzero(~seen)
            if k == 1:
                out[rest] = -16.0
            elif len(rest):
                back = _rows_of(self.contexts[k - 1][0], _hashes(codes[rest, -k:-1]))
                out[rest[back >= 0]] += self.contexts[k - 1][1][back[back >= 0]]
        return out


def learned_models(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from counts (lang, gram of ORDER characters, n)."""
    languages = sorted(counts["lang"].unique())
    codes = np.array([[ord(c) for c in g] for g in counts["gram"]], np.uint32).reshape(-1, ORDER)
    lang = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    amount = counts["n"].to_numpy(np.float64)
    width = len(languages)
    grams, contexts = [], []
    for k in range(1, ORDER + 1):
        # The highest order counts occurrences, lower ones the different characters that come before.
        if k == ORDER:
            own, own_lang, own_n = codes, lang, amount
        else:
            longer = np.unique(np.column_stack([lang, codes[:, -k - 1 :]]), axis=0)
            own, own_lang, own_n = longer[:, 2:], longer[:, 0].astype(np.int64), np.ones(len(longer))
        table, first, at = np.unique(_hashes(own), return_index=True, return_inverse=True)
        n = np.zeros((len(table), width))
        np.add.at(n, (at, own_lang), own_n)
        chars = own[first]
        heads, head_at = np.unique(_hashes(chars[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((len(heads), width)), np.zeros((len(heads), width))
        np.add.at(total, head_at, n)
        np.add.at(kinds, head_at, n > 0)
        known = total > 0
        back = np.where(known, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        if k == 1:
            lower = np.full((len(table), width), 1 / (len(table) + 1))
        else:
            lower = np.exp(LanguageModels(languages, grams, contexts).log_probabilities(chars[:, 1:]))
        p = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[head_at] + back[head_at] * lower
        grams.append((table, np.log(p).astype(np.float32)))
        contexts.append((heads, np.log(back).astype(np.float32)))
    return LanguageModels(languages, grams, contexts)


class WordScores:
    """Summed log probabilities and character counts of words, kept for words seen before."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.known_bytes = 0
        self.scores = np.zeros((1 << 16, len(self.models.languages) + 1), np.float32)

    def _bytes(self, words: set[str]) -> int:
        """Memory that the words take here: their characters, their entry and their row of scores."""
        return sum(map(len, words)) + (150 + 4 * self.scores.shape[1]) * len(words)

    def _add(self, words: list[str]) -> None:
        letters, owner = [], []
        for i, word in enumerate(words):
            for run in [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split():
                letters.append(run)
                owner.append(i)
        first = len(self.known)
        self.known.update(zip(words, range(first, first + len(words)), strict=True))
        while len(self.scores) < len(self.known):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        if letters:
            pad = " " * (ORDER - 1)
            codes = np.frombuffer("".join(f"{pad}{x} " for x in letters).encode("utf-32-le"), np.uint32)
            ends = np.cumsum([len(x) + ORDER for x in letters])
            owners = np.repeat(owner, [len(x) + 1 for x in letters])
            scored = np.ones(len(codes), bool)
            for i in range(ORDER - 1):
                scored[np.r_[0, ends[:-1]] + i] = False
            windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[np.flatnonzero(scored) - ORDER + 1]
            log_p = self.models.log_probabilities(windows)
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            rows = first + owners[starts]
            self.scores[rows, :-1] = np.add.reduceat(log_p, starts)
            self.scores[rows, -1] = np.diff(np.r_[starts, len(owners)])

    def _forget(self, words: set[str]) -> None:
        """Takes out the words that were added last."""
        for word in words:
            del self.known[word]
        self.scores[len(self.known) : len(self.known) + len(words)] = 0

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy per character in each language, and the number of characters, for each whole text."""
        out = np.zeros((len(texts), self.scores.shape[1]))
        for i in range(0, len(texts), 200):
            words = [(t or "").lower().split() for t in texts[i : i + 200]]
            distinct = set().union(*words)
            new = distinct.difference(self.known)
            full = self.known_bytes + self._bytes(new) > KNOWN_BYTES
            if full and 2 * len(new) > len(distinct):  # texts unlike those before, such as another language
                self._clear()
                new, full = distinct, False
            self._add(list(new))
            for j, w in enumerate(words, i):
                if w:
                    out[j] = self.scores[np.fromiter(map(self.known.__getitem__, w), np.int64, len(w))].sum(axis=0, dtype=np.float64)
            if full:
                self._forget(new)
            else:
                self.known_bytes += self._bytes(new)
        out[:, :-1] /= -np.maximum(out[:, -1:], 1)
        return out


def _scores(key: int, models: LanguageModels) -> WordScores:
    """This worker's word scores, kept between tasks that use the same models."""
    return kept(("word scores", key), lambda: WordScores(models))


def labelled_sample(docs: DataFrame, learn: Column) -> DataFrame:
    """text and lang of at most LABELLED_DOCS documents per language, chosen by a hash of doc_id."""
    labelled = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    # A language may have most documents. The lowest draws are wanted, so those far above them go before any are ranked.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    low = (F.col("draw") / 2.0**64 + 0.5) * F.col("size") < RANKED_TIMES * LABELLED_DOCS
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (
        labelled.join(F.broadcast(sizes), "lang").where(low)  # one row per language
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= LABELLED_DOCS).select("doc_id", "lang").distinct()
    )
    # At most LABELLED_DOCS short rows per language, so the texts need not be shuffled.
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    return saved(texts.select("text", "lang"), "labelled-texts")


def gram_counts(sample: DataFrame) -> DataFrame:
    """lang, gram, n: how often each run of ORDER characters stands in the words of a language's texts."""
    words = F.explode(F.split(F.lower(F.regexp_replace("text", r"\P{L}+", " ")), " "))
    counted = sample.select("lang", words.alias("word")).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    return counted.select("lang", F.explode(grams).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def entropy_limits(measured: DataFrame) -> dict[str, tuple[float, float]]:
    """Usual cross-entropy and accepted spread of each language.

    ``measured`` has lang, lang_pred, entropy and size (characters) of labelled
    documents and is read twice, so pass a stored table. Documents whose label
    is not the language they look like are left out.
    """
    right = measured.where("lang = lang_pred")
    usual = right.groupBy("lang").agg(F.avg("entropy").alias("mean"), F.count("*").alias("n"))
    above = (F.col("entropy") - F.col("mean")) * F.sqrt("size")
    spread = (
        right.join(F.broadcast(usual), "lang")  # one row per language
        .groupBy("lang", "mean", "n").agg(F.percentile_approx(above, ACCEPTED_SHARE, 100_000).alias("spread"))
    )
    return {r["lang"]: (r["mean"], max(MARGIN * r["spread"], FEW_DOCS_SPREAD / r["n"] ** 0.5)) for r in spread.collect()}


def languages(docs: DataFrame, learn: Column) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang and any others) with lang_pred, score and accepted.

    Models learn from the rows that ``learn`` selects and that have a language:
    at most LABELLED_DOCS of each, so what the driver gathers stays bounded. All
    of those rows are scored to calibrate the limits.
    lang_pred is the language with the lowest cross-entropy per character, ties
    going to the first by name; it is ``und``, with score 0, for a text without
    letters, a null text, or if there was nothing to learn from. score is the
    share of the predicted language among all, from 0 to 1. accepted is false
    for ``und`` and for cross-entropies above the language's calibrated limit.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, learn)
    models = learned_models(gram_counts(sample).toPandas())
    key = hash(tuple(len(g[0]) for g in models.grams) + tuple(models.languages) + (float(models.grams[-1][1].sum()),))
    shared = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, dtype=object)
        for batch in batches:
            out = _scores(key, shared.value).score(batch["text"].to_pylist())
            entropy = out[:, :-1]
            columns = [batch["lang"], pa.array(names[entropy.argmin(axis=1)], pa.string()), pa.array(entropy.min(axis=1)), pa.array(out[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "lang_pred", "entropy", "size"])

    limits = {}
    if models.languages:
        labelled = docs.where(learn & F.col("lang").isNotNull()).select("text", "lang")
        measured = labelled.mapInArrow(measure, "lang string, lang_pred string, entropy double, size double")
        limits = entropy_limits(saved(measured.where("size > 0"), "labelled-entropies"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        scores = _scores(key, m)
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        mean, spread = (np.array([limits.get(x, (np.inf, np.inf))[i] for x in m.languages] or [0.0]) for i in (0, 1))
        for batch in batches:
            out = scores.score(batch["text"].to_pylist())
            entropy, size = out[:, :-1], out[:, -1]
            if m.languages:
                best = entropy.argmin(axis=1)
                least = entropy.min(axis=1)
                share = 1 / np.exp(SHARPNESS * (least[:, None] - entropy)).sum(axis=1)
                accepted = (least - mean[best]) * np.sqrt(size) <= spread[best]
            else:
                best = share = accepted = least = np.zeros(len(out), np.int64)
            known = (size > 0) & bool(m.languages)
            found = [names[np.where(known, best, len(names) - 1)], np.where(known, share, 0.0), known & accepted.astype(bool)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *FOUND])

    rest = docs.select(*(c for c in docs.columns if c not in FOUND))
    schema = StructType([*rest.schema.fields, *(StructField(n, t) for n, t in FOUND.items())])
    return rest.mapInArrow(predict, schema)


def in_known_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with ``lang`` set to it; all other columns stay as they are."""
    own = {c: f"_own_{c}" for c in docs.columns if c in FOUND}
    accepted = languages(docs.withColumnsRenamed(own), learn).where("accepted").withColumn("lang", F.col("lang_pred"))
    return accepted.drop(*FOUND).withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)
