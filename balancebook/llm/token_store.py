"""Token ids of a corpus as Parquet files that allow selective reads.

One row per document: doc_id, n_tokens and the ids as a list column. Rows are
sorted by doc_id across and within files, row groups are kept small, and pages
are limited by rows, so the page indexes that Spark's writer adds let a reader
fetch the ids of a few documents, or only the metadata, without touching the
rest. The ids column is dictionary-encoded: a vocabulary fits the dictionary,
and an id then takes as many bits as the vocabulary needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancebook.llm.encoding import encoder

SCHEMA = "doc_id long, segment int, row long, n_tokens long, ids array<int>"
LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "compression": "snappy",
}


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encodes the whole texts of ``docs`` (doc_id, text) and writes them to ``path`` in doc_id order.

    A null text is empty and has only ``end_id``; null ids come first; documents
    with equal ids keep one row each. ``segment`` and ``row`` number the sorted
    ranges and the rows in them.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, segment, row = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [x + end for x in enc.encode(part["text"].to_pylist())]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                n = len(ids)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()),
                    pa.array(np.full(n, segment, np.int32)),
                    pa.array(np.arange(row, row + n)),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                ], names=["doc_id", "segment", "row", "n_tokens", "ids"])
                row += n

    # The text breaks ties, so that a second attempt of a task numbers rows alike.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; filters on doc_id and unused columns are skipped in the files."""
    return spark.read.schema(SCHEMA).parquet(path)


def token_starts(stored: DataFrame) -> DataFrame:
    """segment, row and start: how many ids all earlier documents have. Reads only the metadata columns."""
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one row per file range
    bases = (
        stored.groupBy("segment").agg(F.sum("n_tokens").alias("n"))
        .select("segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    inside = Window.partitionBy("segment").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        stored.select("segment", "row", "n_tokens")
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(bases, "segment")
        .select("segment", "row", (F.col("base") + F.col("inside")).alias("start"))
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        flat = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False)).view(np.uint8))
        ends = (4 * ids.offsets.to_numpy()).tolist()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("doc_id", "segment", "row", "n_tokens")), pa.array(sums, pa.int64())],
            names=["doc_id", "segment", "row", "n_tokens", "ids_crc32"],
        )


def token_digests(stored: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit integers) per stored row."""
    sums = stored.mapInArrow(_checksums, "doc_id long, segment int, row long, n_tokens long, ids_crc32 long")
    return sums.join(token_starts(stored), ["segment", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
