"""Collocations: phrases of two or three words that keep together, for each language.

Phrases are mined from a sample first. The phrases frequent there, at a lowered
limit, are the proposal; its border are the phrases that are not frequent there
though all their parts are. One pass over all texts counts the proposal and its
border exactly. If a phrase of the border turns out frequent, longer phrases may
have been missed, so another pass counts those that the wider proposal newly
covers, until a pass finds nothing new. Any phrase that is frequent in all texts
has been counted by then, as its parts are at least as frequent.

The proposal is held as a bitmap of hashes of fixed size, so it can be sent to
every task however large the corpus is. A phrase that shares its bit with
another is counted without need, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.storage import saved

SEED = 42
BITMAP_BITS = 26
SAMPLE_PARTS = 4
# The sample's limit is this share of what a phrase just frequent enough has there on average.
LOWERED = 0.8
FLUSH_WORDS = 4_000_000
SALTS = 16

# Phrases never reach across these; 0xFF stands in no UTF-8 text.
_STOPS = b".,;:!?\n\x0b\x0c\r"
_TO_STOP = bytes.maketrans(_STOPS, b"\xff" * len(_STOPS))


class _Numbers(dict):
    """A running number for each word, given when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ second


def _distinct(columns: list[np.ndarray], numbers: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of number columns, and how often each occurs."""
    width = numbers.bit_length()
    if width * len(columns) > 63:
        rows, n = np.unique(np.stack(columns, axis=1), axis=0, return_counts=True)
        return list(rows.T), n
    key = columns[0].astype(np.int64)
    for c in columns[1:]:
        key = key << width | c
    key, n = np.unique(key, return_counts=True)
    mask = (1 << width) - 1
    return [key >> width * i & mask for i in reversed(range(len(columns)))], n


def _new_phrases(ids: np.ndarray, hashes: np.ndarray, covered: np.ndarray, before: np.ndarray | None, longest: int):
    """Word numbers of the phrases to count at each place of ``ids`` (0 between pieces), by phrase length."""
    if before is None:
        yield [ids[ids > 0]]
    pairs, triples = [], []
    ahead = _pair_hash(hashes[ids[:-1]], hashes[ids[1:]])
    for bitmap in (covered,) if before is None else (covered, before):
        word = _has(bitmap, hashes)
        word[0] = False
        word = word[ids]
        pair = word[:-1] & word[1:]
        pairs.append(pair)
        kept = pair & _has(bitmap, ahead)
        triples.append(kept[:-1] & kept[1:])
    for n, places in enumerate([pairs, triples][: longest - 1], 2):
        at = np.flatnonzero(places[0] if before is None else places[0] & ~places[1])
        yield [ids[at + i] for i in range(n)]


def phrase_counts(docs: DataFrame, covered: np.ndarray, before: np.ndarray | None = None, longest: int = 3) -> DataFrame:
    """lang, phrase, n: how often each phrase stands in ``docs`` (lang, text), if all its parts are in ``covered``.

    Single words are always counted, and all words together as the phrase ''.
    With ``before``, only phrases that it does not cover are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((covered, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        covered, before = shared.value
        numbers, held, size = _Numbers({b"\xff": 0}), {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            words = pa.array(numbers, pa.binary())
            hashes = np.array([xxhash.xxh64_intdigest(w, SEED) for w in numbers], np.uint64)
            for lang, parts in held.items():
                ids = np.concatenate([*parts, [0, 0]])
                if before is None:
                    total = pa.array([int(np.count_nonzero(ids))])
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), total], names=["lang", "phrase", "n"])
                for columns in _new_phrases(ids, hashes, covered, before, longest):
                    columns, n = _distinct(columns, len(numbers))
                    for i in range(0, len(n), 100_000):
                        texts = [words.take(pa.array(c[i : i + 100_000])) for c in columns]
                        phrase = pc.binary_join_element_wise(*texts, b" ").cast(pa.string())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(phrase)), phrase, pa.array(n[i : i + 100_000])], names=["lang", "phrase", "n"]
                        )

        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                by_lang: dict[str, list[bytes]] = {}
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    words = b"\xff".join([*texts, b""]).lower().translate(_TO_STOP).replace(b"\xff", b" \xff ").split()
                    held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                    size += len(words)
                if size >= FLUSH_WORDS:
                    yield from flush()
                    numbers, held, size = _Numbers({b"\xff": 0}), {}, 0
        if held:
            yield from flush()

    parts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Tasks have added up most repeats already, so the rest is added after the shuffle.
    counts = parts.mapInArrow(count, "lang string, phrase string, n long").repartition("lang", "phrase")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _words(phrase: str | Column) -> Column:
    return F.split(phrase, " ")


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """The bitmap of all words and pairs among ``phrases``."""
    first, second = (F.xxhash64(F.get(_words("phrase"), i)) for i in (0, 1))
    turned = F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63))
    key = F.when(F.size(_words("phrase")) == 1, first).otherwise(turned.bitwiseXOR(second))
    bits = phrases.where((F.col("phrase") != "") & (F.size(_words("phrase")) <= 2)).select(F.shiftrightunsigned(key, 64 - BITMAP_BITS).alias("bit"))
    pages = bits.groupBy(F.shiftright("bit", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))).alias("bits"))
    out = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for r in pages.toLocalIterator():
        out[r["page"] << 12 : (r["page"] + 1) << 12] = np.frombuffer(r["bits"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """lang, phrase, n of every word and phrase of up to three words that stands at least ``min_count`` times in a language.

    The phrase '' gives the number of all words. ``docs`` has doc_id, lang and text.
    """
    enough = lambda counts, least: counts.where((F.col("n") >= least) | (F.col("phrase") == ""))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PARTS)) == 0)
    everything = np.full(1 << BITMAP_BITS - 3, 255, np.uint8)
    lowered = max(1, int(LOWERED * min_count / SAMPLE_PARTS))
    covered = bitmap_of(enough(phrase_counts(sample, everything, longest=2), lowered))
    found = saved(enough(phrase_counts(docs, covered), min_count), "phrases")
    while True:
        wider = covered | bitmap_of(found)
        if (wider == covered).all():
            return found
        found = found.unionByName(saved(enough(phrase_counts(docs, wider, covered), min_count), "phrases"))
        covered = wider


def _with_count(cuts: DataFrame, parts: DataFrame, part: str, into: str) -> DataFrame:
    """``cuts`` with the count of its column ``part``. A common word has many phrases, so single words are met in SALTS places."""
    salt = F.when(F.contains(part, F.lit(" ")), 0).otherwise(F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int"))
    counts = parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(into), "salt")
    return cuts.withColumn("salt", salt).join(counts, ["lang", part, "salt"]).drop("salt")


def cut_score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact beyond 64 bits."""
    wide = {c: f"cast({c} as decimal(19,0))" for c in (a, left, right)}
    return F.expr(f"cast((1000000 * ({wide[a]} * {wide[a]})) div ({wide[left]} * {wide[right]}) as long)")


def collocations(docs: DataFrame, min_count: int = 10, longer_share: int = 50, best: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``best`` phrases of each language.

    ``docs`` has doc_id, lang and text; a null language counts as ``und`` and a
    null text as empty. Only A to Z are lower-cased; repeated rows count each.
    Candidates are phrases of two or three words with a count ``a`` of at least
    ``min_count``. The score compares ``a`` with the counts ``l`` and ``r`` of
    the phrase's two sides, at the cut where it is lowest (the first such). A pair
    is left out if a longer candidate with it has ``longer_share`` percent of its
    count or more. ``n`` is the number of words in the language. Equal scores go by
    count, then by phrase.
    """
    counted = frequent_phrases(docs, min_count)
    words = _words("phrase")
    candidates = counted.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"))
    salts = F.when(F.size(words) == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    parts = counted.where((F.size(words) < 3) & (F.col("phrase") != "")).select("lang", "phrase", "n", F.explode(salts).alias("salt"))

    joined = lambda a, b: F.array_join(F.slice(words, a, b), " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("*", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size(words)).alias("right"))
    cuts = _with_count(_with_count(cuts, parts, "left", "l"), parts, "right", "r")
    lowest = F.min(F.struct(cut_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    triples = candidates.where(F.size(words) == 3)
    inside = triples.select("lang", F.explode(F.array(joined(F.lit(1), F.lit(2)), joined(F.lit(2), F.lit(2)))).alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < longer_share * F.col("a"))
    ).drop("longer")

    # A language may have most phrases: the best of each share come first, then the best of those.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    top = alone.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = counted.where("phrase = ''").select("lang", F.col("n").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
