"""Exact top-k search by inner product over all vectors.

Branch and bound on vertical layout: a chunk of candidates is held one
dimension after another, scores grow block of dimensions by block, and after
each block a candidate stays only if its score so far plus the most that the
remaining dimensions can add (the product of the remaining norms) still
reaches the k-th best guaranteed score. What survives all blocks has its exact
score, so nothing is approximate.

Queries and candidates meet as packed chunks: each chunk of candidates is
joined with each block of queries by block number and gives at most k rows per
query, which a window ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.storage import saved

BLOCK_DIMS = 16
QUERY_ROWS = 1024
BROADCAST_BYTES = 32 << 20
EXACT = float(1 << 53)

_CHUNK = "ids binary, vectors binary, dims int"


def _packer(scale: float):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_dims: dict[int, tuple[list, list]] = {}
            for key, vector in zip(batch["id"], batch["vector"], strict=True):
                v = np.asarray(vector, dtype=np.float64)
                if v.size and np.isfinite(v).all():
                    ids, rows = by_dims.setdefault(v.size, ([], []))
                    ids.append(key)
                    rows.append(v)
            for dims, (ids, rows) in by_dims.items():
                whole = np.floor(np.stack(rows) * scale)
                for i in range(0, len(ids), QUERY_ROWS * 8):
                    part = slice(i, i + QUERY_ROWS * 8)
                    yield pd.DataFrame({
                        "ids": [np.asarray(ids[part], dtype=np.int64).tobytes()],
                        "vectors": [whole[part].tobytes()],
                        "dims": [dims],
                    })

    return pack


def best_in_chunk(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The k best candidates of one chunk for each query: lists of (query index, candidate index, score).

    ``vectors`` and ``queries`` hold whole numbers, one row per vector. A
    candidate with the query's own id is left out.
    """
    dims = vectors.shape[1]
    order = np.argsort(-vectors.var(axis=0), kind="stable")  # dimensions that tell most come first
    columns, q = np.ascontiguousarray(vectors.T[order]), queries[:, order]
    ends = [*range(BLOCK_DIMS, dims, BLOCK_DIMS), dims]
    rest = [np.sqrt((columns[e:] ** 2).sum(axis=0)) for e in ends]
    q_rest = [np.sqrt((q[:, e:] ** 2).sum(axis=1)) for e in ends]
    first = q[:, : ends[0]] @ columns[: ends[0]]
    found = []
    for i in range(len(q)):
        alive = np.flatnonzero(ids != query_ids[i])
        score = first[i, alive]
        for b, end in enumerate(ends):
            if b:
                score = score + q[i, ends[b - 1] : end] @ columns[ends[b - 1] : end, alive]
            if end < dims and len(alive) > k:
                slack = rest[b][alive] * q_rest[b][i] * (1 + 1e-9) + 1e-6
                reached = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                stay = score + slack >= reached
                alive, score = alive[stay], score[stay]
        top = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(top), i), alive[top], score[top]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _searcher(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                x = np.frombuffer(row.vectors).reshape(-1, row.dims)
                q = np.frombuffer(row.query_vectors).reshape(-1, row.dims)
                if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * row.dims >= EXACT:
                    raise ValueError("components are too large for exact scores; choose a smaller scale")
                who, what, score = best_in_chunk(ids, x, query_ids, q, k)
                yield pd.DataFrame({
                    "block": row.block, "query": who, "query_id": query_ids[who],
                    "vec_id": ids[what], "score": score.astype(np.int64),
                })

    return search


def top_k(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 10, scale: float = 1024) -> DataFrame:
    """For every row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    Returns query_id, rank (from 1), vec_id, score. Components count as
    floor(``scale`` * x); scores are exact integers, and ties go to the smaller
    id. Rows whose id or vector is null or empty, or whose vector holds a null
    or non-finite component, take no part; vectors meet only vectors of their
    own length. A query with fewer than ``k`` candidates gets them all, an
    empty table gives no rows, and repeated query rows are answered each. Finite
    components too large for exact scores raise an error.
    """
    clean = F.col("vector").isNotNull() & F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where(clean)
    pack = _packer(scale)
    queries = saved(
        rows.where("asks").drop("asks").mapInPandas(pack, _CHUNK)
        .select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"),
                F.col("vectors").alias("query_vectors"), "dims"),
        "query-blocks",
    )
    size = queries.agg(F.sum(F.length("query_vectors"))).first()[0] or 0
    chunks = rows.drop("asks").mapInPandas(pack, _CHUNK)
    # The queries are a stated set, sent to the tasks in slices of bounded size: candidates are read once for each and never shuffled.
    slices = max(1, -(-size // BROADCAST_BYTES))
    slice_of = F.pmod(F.xxhash64("block"), F.lit(slices))
    met = reduce(DataFrame.unionByName, (chunks.join(F.broadcast(queries.where(slice_of == i)), "dims") for i in range(slices)))
    found = met.mapInPandas(_searcher(k), "block long, query long, query_id long, vec_id long, score long")
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
