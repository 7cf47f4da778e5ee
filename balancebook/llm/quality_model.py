"""A learned quality score for whole texts.

A factorisation machine weighs hashed words, statistics of the text's structure
and its size, and all their pairwise interactions. The interactions have low
rank, so their sum over all pairs follows from the sum of squares identity in
time linear in the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 14
FACTORS = 8
LABELLED_DOCS = 6_000
EPOCHS = 12
BATCH = 128

_CLASSES = [range(65, 91), range(97, 123), range(48, 58), b".,;:'\"", b"!?", b"#*$%&|<>@=+_~^/\\{}[]", b"\n", b" \t", range(128, 256)]
_CLASS = np.zeros((256, len(_CLASSES)))
for _i, _c in enumerate(_CLASSES):
    _CLASS[list(_c), _i] = 1
STATISTICS = len(_CLASSES) + 5


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's distinct words, and its structure and size statistics. A null text is empty."""
    text = text or b""
    words = text.split()
    distinct = set(words)
    buckets = np.array([zlib.crc32(w) for w in distinct], np.int64) % WORD_BUCKETS
    shares = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS / max(1, len(text)))
    lines = text.split(b"\n")
    n = max(1, len(words))
    sizes = [
        len(distinct) / n, len(text) / n / 10, len(set(lines)) / len(lines),
        np.log1p(len(text)) / 10, np.log1p(len(words)) / 10,  # size as metadata has it
    ]
    return np.unique(buckets), np.r_[shares, sizes]


@dataclass
class FactorisationMachine:
    """Weights and factors of word buckets, then of the statistics, which are centred and scaled."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def standard(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.centre) / self.scale, -4, 4)

    def score(self, buckets: np.ndarray, statistics: np.ndarray) -> float:
        """Probability that the text is good."""
        x = self.standard(statistics)
        share = 1 / np.sqrt(max(1, len(buckets)))
        w, v = self.weights, self.factors
        own = v[buckets]
        total = own.sum(axis=0) * share + x @ v[WORD_BUCKETS:]
        squares = (own * own).sum() * share**2 + (x * x) @ (v[WORD_BUCKETS:] ** 2).sum(axis=1)
        raw = self.bias + w[buckets].sum() * share + x @ w[WORD_BUCKETS:] + (total @ total - squares) / 2
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def trained(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Fits the machine to labelled features by log loss with Adam steps; the same rows give the same machine."""
    rng = np.random.default_rng(seed)
    statistics = np.array([s for _, s in rows]).reshape(-1, STATISTICS)
    model = FactorisationMachine(
        0.0, np.zeros(WORD_BUCKETS + STATISTICS), rng.normal(0, 0.01, (WORD_BUCKETS + STATISTICS, FACTORS)),
        statistics.mean(axis=0) if len(rows) else np.zeros(STATISTICS),
        np.maximum(statistics.std(axis=0), 1e-3) if len(rows) else np.ones(STATISTICS),
    )
    if not len(rows):
        model.factors[:] = 0
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    dense = model.standard(statistics)
    every = np.arange(WORD_BUCKETS, WORD_BUCKETS + STATISTICS)
    w = np.column_stack([model.weights, model.factors])
    mean, square, step = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            picked = order[at : at + BATCH]
            index = np.concatenate([np.r_[rows[i][0], every] for i in picked])
            value = np.concatenate([np.r_[np.full(len(rows[i][0]), 1 / np.sqrt(max(1, len(rows[i][0])))), dense[i]] for i in picked])
            sizes = np.array([len(rows[i][0]) + STATISTICS for i in picked])
            starts = np.cumsum(sizes) - sizes
            part = w[index] * value[:, None]
            sums = np.add.reduceat(part, starts)
            pairs = (sums[:, 1:] ** 2 - np.add.reduceat(part[:, 1:] ** 2, starts)).sum(axis=1) / 2
            wrong = 1 / (1 + np.exp(-np.clip(model.bias + sums[:, 0] + pairs, -30, 30))) - labels[picked]
            slope = np.repeat(wrong / len(picked), sizes)[:, None] * value[:, None]
            slope = slope * np.column_stack([np.ones(len(part)), np.repeat(sums[:, 1:], sizes, axis=0) - part[:, 1:]])
            change = np.column_stack([np.bincount(index, slope[:, f], len(w)) for f in range(w.shape[1])]) + 1e-5 * w
            step += 1
            mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
            w -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            model.bias -= 0.02 * wrong.mean()
    model.weights, model.factors = w[:, 0].copy(), w[:, 1:].copy()
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) for every row of ``docs`` (doc_id, text).

    The machine learns from the rows of ``labels`` (doc_id, quality 0 or 1) that
    ``learn`` selects: at most LABELLED_DOCS of them, chosen by a hash, so that
    what the driver gathers stays bounded. Null labels don't count. Null and
    empty texts are scored like any other; without labels every score is 0.5.
    """
    chosen = (
        labels.where(learn & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED_DOCS)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "buckets": [b for b, _ in found], "statistics": [s for _, s in found]})

    sample = texts.join(F.broadcast(chosen), "doc_id").mapInPandas(
        measure, "doc_id long, quality int, buckets array<long>, statistics array<double>"
    ).toPandas().sort_values(["doc_id", "quality"])
    rows = [(np.asarray(b, np.int64), np.asarray(s)) for b, s in zip(sample["buckets"], sample["statistics"], strict=True)]
    shared = docs.sparkSession.sparkContext.broadcast(trained(rows, sample["quality"].to_numpy(np.float64)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [shared.value.score(*features(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.array(scores, np.float64)})

    return texts.mapInPandas(score, "doc_id long, score double")
