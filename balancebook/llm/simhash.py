"""Near-copies by SimHash: fingerprints that differ in a few bits.

Fingerprints are compared exactly, in tiles: numpy takes the exclusive-or of a
tile against a stretch of others and counts the bits, and stretches whose
population counts lie further apart than the radius are skipped, as they cannot
match. Only fingerprints that can match meet at all: cut into ``radius + 2``
blocks of bits, two fingerprints within the radius agree on at least two blocks,
so each pair of blocks deals out its own groups. Equal fingerprints are one row
from the start, and a group too large for one task is split into parts that meet
part by part. Links lead to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.llm.components import components
from balancebook.llm.storage import saved
from balancebook.llm.worker import drop_kept

BITS = 64
SEED = 42
GROUP_ROWS = 20_000
TILE = 256
SHORT_RUN = 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    ends = starts[min(shingle_words, len(words)) :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, n, 65_536):
        part = hashes[i : i + 65_536]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, a hash of the text and the fingerprint of the whole text as a signed long, one row per document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_kept()
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "fingerprint": prints.view(np.int64)})

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(run, "doc_id long, text_hash long, fingerprint long")


def _blocks(radius: int) -> list[int]:
    """Bit masks of radius + 2 blocks of nearly equal width."""
    ends = [BITS * i // (radius + 2) for i in range(radius + 3)]
    return [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _within(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` within ``radius`` of each other, directly or through others."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    left, ones = prints[order], ones[order].astype(np.int64)
    reached = left[:0]
    while len(left) or len(reached):
        if not len(reached):
            reached, left, ones = left[:1], left[1:], ones[1:]
        tile, reached = reached[:TILE], reached[TILE:]
        counts = np.bitwise_count(tile).astype(np.int64)
        a, b = np.searchsorted(ones, [counts.min() - radius, counts.max() + radius + 1])
        keep = np.ones(len(left), bool)
        for i in range(a, b, 16 * TILE):
            other = left[i : min(b, i + 16 * TILE)]
            near = np.bitwise_count(tile[:, None] ^ other) <= radius
            hit = near.any(axis=0)
            if hit.any():
                yield tile[near.argmax(axis=0)[hit]], other[hit]
                reached = np.concatenate([reached, other[hit]])
                keep[i : i + len(other)] &= ~hit
        if not keep.all():
            left, ones = left[keep], ones[keep]


def _linker(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch["group"].to_numpy(np.int64)])
                prints = np.concatenate([prints, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
            done = len(keys) if batch is None or not len(keys) else int(starts[-1])  # the last group may go on
            lengths = np.diff(np.r_[starts, len(keys)])
            found = []
            for shift in range(1, SHORT_RUN):  # all short groups at once
                near = (keys[:done][shift:] == keys[:done][:-shift]) & (np.bitwise_count(prints[:done][shift:] ^ prints[:done][:-shift]) <= radius)
                found.append((prints[:done][shift:][near], prints[:done][:-shift][near]))
            for start, length in zip(starts, lengths, strict=True):
                if length > SHORT_RUN and start < done:
                    found.extend(_within(prints[start : start + length], radius))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pd.DataFrame({"a": a, "b": b})
            keys, prints = keys[done:], prints[done:]

    return link


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect all fingerprints within ``radius`` bits of each other, directly or through others.

    ``distinct`` has each fingerprint once and is read twice, so pass a stored table.
    """
    masks = [_signed(x | y) for x, y in combinations(_blocks(radius), 2)]
    choices = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    dealt = distinct.select("fingerprint", F.explode(choices).alias("choice"))
    large = saved(
        dealt.groupBy("choice").count().where(F.col("count") > GROUP_ROWS)
        .select("choice", F.ceil(F.col("count") / GROUP_ROWS).alias("parts")),
        "large-groups",
    )
    # Each part of a large group meets every part, itself included.
    own = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts"))
    groups = F.when(F.col("parts").isNull(), F.array("choice")).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda u: F.xxhash64("choice", F.least(own, u), F.greatest(own, u)))
    )
    return (
        dealt.join(large, "choice", "left").select("fingerprint", F.explode(groups).alias("group"))
        .repartition("group").sortWithinPartitions("group")
        .mapInPandas(_linker(radius), "a long, b long")
    )


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, text_hash, fingerprint, component and component_id of every row; two components may share a component_id."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(names, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs`` (doc_id, text).

    Words lie between ASCII white space and compare without the case of A-Z. A
    fingerprint bit is set if it is set in over half the XXH64 hashes of the
    shingles. Documents whose fingerprints differ in at most ``radius`` bits are
    linked, and component_id is the smallest doc_id that links lead to, the
    document's own included. Texts shorter than a shingle count as one; null
    texts and texts without words have fingerprint zero and are linked like any
    other. A document without doc_id is linked too but names no component.
    """
    return _grouped(docs, shingle_words, radius).select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document left of each group of near-copies, the one with the smallest doc_id.

    Rows that repeat this doc_id and text are left out too; of different texts with
    this doc_id in a group, one stays. Documents without doc_id cannot be told apart and all stay.
    """
    first = (
        _grouped(docs, shingle_words, radius).where("doc_id = component_id")
        .groupBy("component", "doc_id").agg(F.min("text_hash").alias("text_hash")).drop("component")
    )
    # The row itself travels as one column, as ``docs`` may have columns of any name.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    key = ["doc_id", "text_hash"]
    kept = rows.join(first, key, "left_semi").dropDuplicates(key).select("row.*")
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))
