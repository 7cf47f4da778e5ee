"""A training mixture of several sources at target weights.

Each source's words form one stream, cut into blocks of a fixed number of words.
Its target says how many block slots it gets; a multinomial draw spreads the
slots over the output shards. Slots are mapped to blocks by a pseudorandom
permutation of the source's block numbers, a new one for each pass over the
source, and joined with the blocks by number. So no block comes up a second time
before all have come up once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.positions import buckets_for, running_total, unit_hash
from balancebook.llm.storage import saved
from balancebook.llm.worker import drop_kept

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD.pattern)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """``sizes`` (source, source_size) with source_number and target, in words.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size, and the others share the excess by weight. Filling the sources in
    order of size per weight finds that level in one pass: a source is full if
    it cannot hold what its weight gets of what is left. One row per source.
    """
    numbered = sizes.withColumn("source_number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_number") % len(weights) + 1).cast("int"))
    limits = numbered.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_number")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(later))
    # Past the first source that is not full the level only falls, so that source has the largest.
    open_level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).select("source", "source_size", "source_number", "target")


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` selects.

    A Feistel network shuffles the next power of four; values beyond ``size``
    go through it again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for r in range(4):
            mixed = (right + k + np.uint64(r * 0x9E3779B9)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _drawn_slots(seed: int, shard_slots: int, total_slots: int):
    shards = max(1, -(-total_slots // shard_slots))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, slots in zip(batch["source_number"], batch["slots"], strict=True):
                rng, first, left = np.random.default_rng([seed, source]), 0, int(slots)
                for at in range(0, shards, 100_000):  # a hundred thousand shards at a time
                    n = min(100_000, shards - at)
                    here = left if at + n == shards else rng.binomial(left, n / (shards - at))
                    counts = rng.multinomial(here, np.full(n, 1 / n))
                    yield pd.DataFrame({
                        "source_number": source, "shard": np.arange(at, at + n),
                        "first": first + np.cumsum(counts) - counts, "count": counts,
                    })[counts > 0]
                    first, left = first + here, left - here

    return draw


def _blocks_of_slots(seed: int):
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot, blocks = batch["slot"].to_numpy(), batch["blocks"].to_numpy()
            turn = slot // blocks
            key = (batch["source_number"].to_numpy() * 1_000_003 + turn) * 1_000_003 + seed
            yield pd.DataFrame({
                "source_number": batch["source_number"], "shard": batch["shard"], "slot": slot,
                "pass": turn, "block": permuted(slot % blocks, blocks, key),
            })

    return number


def mixture(
    streams: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0, shard_slots: int = SHARD_SLOTS
) -> DataFrame:
    """The mixture as word ranges: source_number, shard, slot, pass, stream_start, word_from, word_to.

    ``streams`` has source_number, stream_start (words of the source before the
    document) and size; ``targets`` comes from ``source_targets``. ``pass`` counts
    how often the source has come up before. An output shard gets ``shard_slots`` blocks
    on average. Empty documents give no ranges.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - passes * F.col("source_size")) / block_words)
    quotas = targets.where("source_size > 0").select(
        "source_number", blocks.alias("blocks"), (passes * blocks + F.least(rest, blocks)).cast("long").alias("slots")
    )
    total = quotas.agg(F.sum("slots")).first()[0] or 0
    slots = (
        quotas.select("source_number", "slots")
        .mapInPandas(_drawn_slots(seed, shard_slots, total), "source_number long, shard long, first long, count long")
        .repartition("source_number", "shard")
        .join(quotas.select("source_number", "blocks"), "source_number")
        .select("source_number", "shard", "blocks", F.explode(F.expr("sequence(first, first + count - 1)")).alias("slot"))
        .mapInPandas(_blocks_of_slots(seed), "source_number long, shard long, slot long, pass long, block long")
    )
    start, size = F.col("stream_start"), F.col("size")
    parts = streams.where("size > 0").select(
        F.col("source_number").cast("long"), "stream_start", "size",
        F.explode(F.sequence(F.floor(start / block_words), F.floor((start + size - 1) / block_words))).alias("block"),
    )
    # Slots grow with the corpus, though they are made from a small table: never broadcast them.
    return parts.join(slots.hint("merge"), ["source_number", "block"]).select(
        "source_number", "shard", "slot", "pass", "stream_start",
        F.greatest(F.col("block") * block_words - start, F.lit(0)).alias("word_from"),
        F.least((F.col("block") + 1) * block_words - start, size).alias("word_to"),
    )


def source_streams(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Each document's place in its source's stream, and the sources' targets.

    ``docs`` has doc_id, text and source. The first table has doc_id, source,
    size, source_number, source_size, target, stream_start and text_hash, one
    row per document; a seeded hash sets the order of a source.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), text_hash), "document-sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    numbered = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = unit_hash(F.lit(seed), "doc_id", "text_hash")
    buckets = F.lit(buckets_for(sized.count()))
    placed = numbered.withColumn("order", order).withColumn("bucket", F.floor(F.col("order") * buckets))
    ranks = [F.col("order"), F.col("doc_id"), F.col("text_hash")]
    streams = running_total(placed, ["source_number"], "bucket", ranks, F.col("size"), "stream_start").drop("order", "bucket")
    return saved(streams, "source-streams"), targets


def mixed_words(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """How many words of each document the mixture takes: doc_id, size, source_size, target, taken, shards.

    One row per row of ``docs``, repeated ones included. Repeats of a word range
    count each time. ``shards`` lists the output shards that the words were drawn
    for. Null and empty texts have size and taken 0 and no shards.
    """
    streams, targets = source_streams(docs, seed)
    taken = (
        mixture(streams, targets, block_words, seed, shard_slots)
        .groupBy("source_number", "stream_start")
        .agg(F.sum(F.col("word_to") - F.col("word_from")).alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
        .withColumn("has_words", F.lit(True))
    )
    return (
        streams.withColumn("has_words", F.col("size") > 0)
        .join(taken, ["source_number", "stream_start", "has_words"], "left")
        .select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
            F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"),
        )
    )


def _cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    drop_kept()
    columns = ["doc_id", "text", "lang", "source"]
    for batch in batches:
        rows = []
        for doc_id, text, lang, source, size, ranges in batch[[*columns, "_size", "ranges"]].itertuples(index=False):
            runs: list[list[int]] = []
            for turn, a, b in sorted((r["pass"], r["word_from"], r["word_to"]) for r in ranges):
                if runs and runs[-1][0] == turn and runs[-1][2] == a:
                    runs[-1][2] = b
                else:
                    runs.append([turn, a, b])
            spans = None
            for _, a, b in runs:
                if b - a == size:
                    rows.append((doc_id, text, lang, source))
                else:
                    spans = spans or [m.span() for m in WORD.finditer(text)]
                    rows.append((doc_id, text[spans[a][0] : spans[b - 1][1]], lang, source))
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def _texts_with_ranges(docs: DataFrame, streams: DataFrame, ranges: DataFrame) -> DataFrame:
    """doc_id, text, lang and source of the documents in the mixture, with their size and ``ranges``."""
    # Rows with equal id, source and text are interchangeable: they are numbered on both sides and meet one to one.
    keys = ["_id", "_source", "_hash"]
    places = (
        streams.where("size > 0").join(ranges, ["source_number", "stream_start"])
        .select(_key("doc_id", "_id"), _key("source", "_source"), F.col("text_hash").alias("_hash"), F.col("size").alias("_size"),
                "ranges", "stream_start")
        .withColumn("_copy", F.row_number().over(Window.partitionBy(*keys).orderBy("stream_start"))).drop("stream_start")
    )
    texts = (
        docs.select("doc_id", "text", "lang", "source", _key("doc_id", "_id"), _key("source", "_source"), F.xxhash64("text").alias("_hash"))
        .withColumn("_copy", F.row_number().over(Window.partitionBy(*keys).orderBy("lang")))
    )
    return texts.join(places, [*keys, "_copy"])


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mixture as documents: doc_id, text, lang, source, n_chars.

    A document that the mixture takes whole keeps its text as it is, once for
    each pass; one taken in part gives a row for each unbroken stretch of words.
    Documents without words are not in the mixture.
    """
    streams, targets = source_streams(docs, seed)
    ranges = (
        mixture(streams, targets, block_words, seed)
        .groupBy("source_number", "stream_start").agg(F.collect_list(F.struct("pass", "word_from", "word_to")).alias("ranges"))
    )
    cut = _texts_with_ranges(docs, streams, ranges).mapInPandas(_cut_texts, "doc_id long, text string, lang string, source string")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def _slot_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    drop_kept()
    for batch in batches:
        for doc_id, text, source, ranges in batch[["doc_id", "text", "source", "ranges"]].itertuples(index=False):
            spans = [m.span() for m in WORD.finditer(text)]
            rows = [(r["shard"], source, r["slot"], doc_id, text[spans[r["word_from"]][0] : spans[r["word_to"] - 1][1]]) for r in ranges]
            yield pd.DataFrame(rows, columns=["shard", "source", "slot", "doc_id", "text"]).astype({"doc_id": "Int64"})


def mixed_shards(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mixture as its output shards hold it: shard, source, slot, doc_id, text.

    How many blocks of each source a shard holds was drawn for it. A block is one
    slot of its source; it has a row for each document that it touches. Write the
    rows partitioned by ``shard`` to get one folder for each. Documents without
    words are not in the mixture.
    """
    streams, targets = source_streams(docs, seed)
    ranges = (
        mixture(streams, targets, block_words, seed, shard_slots)
        .groupBy("source_number", "stream_start").agg(F.collect_list(F.struct("shard", "slot", "word_from", "word_to")).alias("ranges"))
    )
    return _texts_with_ranges(docs, streams, ranges).mapInPandas(_slot_texts, "shard long, source string, slot long, doc_id long, text string")


def _key(column: str, name: str) -> Column:
    """A column as text that is never null, so that null keys meet."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias(name)
