"""Packing of tokenized documents into fixed-length training sequences.

Sum-of-squares packing: a piece goes where it leaves the sum, over all residual
gaps, of the squared number of open sequences with that gap smallest. Keeping
those counts level keeps a fitting gap at hand for any later piece. Pieces come
longest first, so the last and short ones close what is still open, and a new
sequence is opened only when no open one has room.

Documents longer than a sequence are cut; everything else stays in one piece.
Groups of pieces are dealt out evenly and packed in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.llm.encoding import encoder
from balancebook.llm.storage import saved

GROUP_PIECES = 100_000


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of ``capacity`` but the first, which has the rest."""
    first = length % capacity
    starts = ([0] if first else []) + list(range(first, length, capacity))
    return [(s, e - s) for s, e in zip(starts, [*starts[1:], length], strict=True)]


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by the sum-of-squares rule, longest pieces first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by residual gap
    count = np.zeros(capacity + 1, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        fits = count[n:capacity]
        if fits.any():
            # Growth of the sum of squares when a sequence moves from each gap to the gap less the piece.
            growth = 2 * (count[: capacity - n] - fits) + 2
            growth[0] = 1 - 2 * fits[0]  # a full sequence is open no more
            gap = n + int(np.argmin(np.where(fits > 0, growth, np.iinfo(np.int64).max)))
            s = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, s, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = s, capacity - gap
        if gap > n:
            open_with[gap - n].append(s)
            count[gap - n] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's pieces: doc_id, piece, start, length, ids_crc32 and an even running number ``turn``.

    ``docs`` has doc_id and text; ``end_id`` closes each document. A null text is empty.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, turn = encoder(shared.value), TaskContext.get().partitionId() * 7919
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], enc.encode(batch["text"]), strict=True):
                view = memoryview(ids + end)
                for piece, (start, n) in enumerate(cuts(len(view) // 4, capacity)):
                    rows.append((doc, piece, start, n, zlib.crc32(view[4 * start : 4 * (start + n)]), turn))
                    turn += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "turn"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, turn long"
    )


def packed(pieces: DataFrame, length: Column, capacity: int, turn: Column) -> DataFrame:
    """``pieces`` with sequence_id and offset: their places in sequences of ``capacity`` tokens.

    ``length`` is from 1 to ``capacity``; ``turn`` is any stored running number
    that deals the pieces evenly into groups of about GROUP_PIECES. Equal pieces
    are placed one by one, and an empty table gives no rows. ``pieces`` is read
    twice, so pass a stored table.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    fields = pieces.schema.fields
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(group["_length"].to_numpy(), capacity)
        first = int(group["_group"].iloc[0]) << 32
        return group.drop(columns=["_group", "_length"]).assign(sequence_id=first + sequence, offset=offset)

    return (
        pieces.withColumns({"_group": F.pmod(turn, F.lit(groups)), "_length": length.cast("long")})
        .groupBy("_group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )


def packed_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = saved(token_pieces(docs, tokenizer_json, capacity, end_id), "token-pieces")
    return packed(pieces, F.col("length"), capacity, F.col("turn")).drop("turn")
