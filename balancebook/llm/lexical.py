"""Ranked full-text search: the documents that best match the words of each query.

Documents are searched in segments. Each segment has a posting list for every
query term, in document order, and over all lists a sparse table that gives the
largest impact in any stretch of a list at once. A search starts with the whole
segment as one interval of documents. The sum, over the query's terms, of the
largest impact inside an interval is the most that any of its documents can
score; the intervals with the highest such bound are split first, at the
document with the largest impact, which is then scored exactly. An interval
whose bound cannot reach the k-th best score is dropped whole, so results are
exact.

Scores are whole numbers: a term's weight, from its rarity, times its frequency
in the document dampened by the document's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.storage import saved

# Queries are sent to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
SEGMENT_POSTINGS = 1 << 20
# Intervals split together: enough to keep numpy busy, few enough to stay best-first.
ROUND = 64

# Terms are runs of ASCII letters and digits and of all other non-ASCII characters.
_GAPS = bytes(i for i in range(128) if not chr(i).isalnum())
_TO_BLANKS = bytes.maketrans(_GAPS, b" " * len(_GAPS))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with only A to Z lower-cased."""
    return (text or b"").lower().translate(_TO_BLANKS).split()


def _flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.int64), *lists]), np.cumsum([0, *map(len, lists)])


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all its terms, repeats included), and the terms of the vocabulary in it with their frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                counts = Counter(words)
                both = [w for w in counts if w in known]
                lengths.append(len(words))
                found.append(np.array([known[w] for w in both], np.int32))
                times.append(np.array([counts[w] for w in both], np.int32))
            flat, ends = _flat(found)
            ends = pa.array(ends.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(flat.astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(_flat(times)[0].astype(np.int32))),
            ], names=["doc_id", "n", "terms", "times"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Segment:
    """Posting lists of some documents, with the largest impact of any stretch of a list at hand."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """``owner`` is each posting's document, as an index into ``ids``."""
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.size = ids[order], len(ids)
        keys = term.astype(np.int64) * self.size + place[owner]
        scored = np.flatnonzero(impact > 0)
        by_key = scored[np.argsort(keys[scored])]
        self.keys, self.impact = keys[by_key], np.r_[impact[by_key], 0]
        # Row j holds, for each posting, the best of the 2^j postings from it on.
        longest = int(np.bincount(term[by_key]).max(initial=1))
        best = [np.arange(len(self.impact), dtype=np.int32)]
        for j in range(longest.bit_length() - 1):
            last, step = best[-1], 1 << j
            a, b = last[:-step], last[step:]
            best.append(np.r_[np.where(self.impact[a] >= self.impact[b], a, b), last[-step:]])
        self.best = np.stack(best)

    def _largest(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posting with the largest impact from ``begin`` up to ``end``, and that impact; 0 for none."""
        some = end > begin
        level = np.frexp(np.maximum(end - begin, 1))[1] - 1
        a = self.best[level, begin]
        b = self.best[level, np.maximum(end - (1 << level), 0)]
        at = np.where(self.impact[a] >= self.impact[b], a, b)
        return at, np.where(some, self.impact[at], 0)

    def search(self, query: np.ndarray, k: int, least: tuple[int, int] = (0, 0)) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best documents for the terms ``query``, equal scores by ascending id.

        ``least`` is the score and id of a document that all results must come before; score 0 sets no bar.
        """
        base = query.astype(np.int64) * self.size
        begin, end = (np.searchsorted(self.keys, base + x)[None] for x in (0, self.size))
        first = np.zeros(1, np.int64)
        top_score, top_at = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, value = self._largest(begin, end)
        bound = value.sum(axis=1)
        while True:
            # Keep what can still come before the k-th best document.
            stay = bound > 0
            bars = [least] if least[0] else []
            if len(top_at) == k:
                bars.append((top_score[-1], self.ids[top_at[-1]]))
            for score, doc in bars:
                stay &= (bound > score) | ((bound == score) & (self.ids[np.minimum(first, self.size - 1)] <= doc))
            if not stay.all():
                begin, end, first, at, value, bound = (x[stay] for x in (begin, end, first, at, value, bound))
            if not len(bound):
                break
            now = np.argpartition(-bound, ROUND)[:ROUND] if len(bound) > ROUND else np.arange(len(bound))
            later = np.ones(len(bound), bool)
            later[now] = False
            rows = np.arange(len(now))
            strongest = value[now].argmax(axis=1)
            split = self.keys[at[now][rows, strongest]] - base[strongest]
            wanted = base + split[:, None]
            cut = np.searchsorted(self.keys, wanted)
            here = (cut < end[now]) & (np.r_[self.keys, -1][cut] == wanted)
            score = np.where(here, self.impact[cut], 0).sum(axis=1)
            top_score, top_at = np.r_[top_score, score], np.r_[top_at, split]
            order = np.lexsort((top_at, -top_score))[:k]
            top_score, top_at = top_score[order], top_at[order]
            new_begin, new_end = np.concatenate([begin[now], cut + here]), np.concatenate([cut, end[now]])
            new_at, new_value = self._largest(new_begin, new_end)
            begin, end = np.concatenate([begin[later], new_begin]), np.concatenate([end[later], new_end])
            at, value = np.concatenate([at[later], new_at]), np.concatenate([value[later], new_value])
            bound = np.concatenate([bound[later], new_value.sum(axis=1)])
            first = np.concatenate([first[later], first[now], split + 1])
        return top_score, self.ids[top_at]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Whole-number weight of terms that ``holding`` of all ``documents`` have: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def _best_documents(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int) -> DataFrame:
    """query (its number), doc_id, score: up to ``k`` documents of each task for each query."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def finish(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, n = (table[c].to_numpy() for c in ("doc_id", "n"))
            lists = table["terms"].combine_chunks()
            owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term = lists.flatten().to_numpy()
            times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * n * documents // all_terms
            segment = Segment(ids, owner, term, weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[owner])))
            for q, query in enumerate(queries):
                score, doc = best[q]
                bar = (int(score[-1]), int(doc[-1])) if len(doc) == k else (0, 0)
                found = segment.search(query, k, bar)
                score, doc = np.r_[score, found[0]], np.r_[doc, found[1]]
                order = np.lexsort((doc, -score))[:k]
                best[q] = score[order], doc[order]

        held, postings = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                held.append(batch.slice(i, 1000))
                postings += len(held[-1]["terms"].flatten())
                if postings >= SEGMENT_POSTINGS:
                    finish(held)
                    held, postings = [], 0
        if postings:
            finish(held)
        counts = [len(doc) for _, doc in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), counts)),
            pa.array(_flat([doc for _, doc in best])[0]), pa.array(_flat([score for score, _ in best])[0]),
        ], names=["query", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, "query long, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``k`` documents that score highest for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    are ignored. Each term of a query counts once. Only documents with a score
    above 0 are ranked, equal scores by ascending doc_id, so a query may have
    fewer than ``k`` rows, and one without known terms has none. A null text has
    no terms. Documents without an id are left out; documents that repeat an id
    are ranked each. A query row that repeats another exactly is answered once.
    """
    asked = saved(queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct(), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = None
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        vocabulary: dict[bytes, int] = {}
        numbers = [sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(r["text"])}) for r in block]
        counted = saved(document_terms(docs, vocabulary), "document-terms")
        documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[r["term"]] = r["count"]
        wanted = [np.array([t for t in q if holding[t]], np.int64) for q in numbers]
        found = _best_documents(counted, wanted, term_weights(documents, holding), documents, all_terms or 1, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(block)], f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        part = top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = part if out is None else out.unionByName(part)
    return out
