"""Continuous landing of uploaded extracts with Structured Streaming.

Uploads arrive as files of raw text cells (one file per uploaded workbook, the
rows of its first sheet) in an incoming folder. Each micro-batch is landed by the
batch landing, so both give the same tables: journal lines partitioned by company
and year, and misfiled rows set aside. Audit rows per file go to one folder per
micro-batch.

The source records every file that it has read in the checkpoint and never
drops one for its age. The landing keeps a log of landed uploads and takes only
rows that the tables do not have yet: a batch that is replayed after a stop, or an
upload sent again as another file, adds nothing. A file is read whole by one micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancebook.functions.columns import trim_all
from balancebook.sources.ingest import TYPED_COLUMNS, UPLOAD_ROW, typed_cells, write_landing

RAW_SCHEMA = (
    "raw_id bigint, source_file string, source_row int, company_code string, company_name string, "
    "fiscal_year string, group_account string, group_account_name string, account string, posting_date string, "
    "document_no string, amount string, text string, reference string, doc_type string, offset_account string, "
    "doc_type_name string, entry_date string, entry_time string, user_id string"
)


# Uploads of one micro-batch. A batch has a fixed cost, so their number follows the size of what has arrived, not the number of files.
BATCH_BYTES = 1 << 30


@dataclass(frozen=True)
class LandingPaths:
    """Folders of one landing stream: incoming uploads, outputs and checkpoints (shared storage)."""

    incoming: str
    table: str
    quarantine: str
    audit: str
    checkpoints: str


def audit_rows(batch: DataFrame) -> DataFrame:
    """Per file of a micro-batch: rows read and mistyped cells per typed column."""
    typed = typed_cells()
    cells = batch.select(
        "source_file",
        *[F.col(x).alias(f"__raw_{x}") for x in TYPED_COLUMNS],
        *[typed[x].alias(x) for x in TYPED_COLUMNS],
    )
    return cells.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[
            F.count_if(F.col(f"__raw_{x}").isNotNull() & (trim_all(F.col(f"__raw_{x}")) != "") & F.col(x).isNull()).alias(
                f"mistyped_{x}"
            )
            for x in TYPED_COLUMNS
        ],
    )


def start_landing(
    spark: SparkSession,
    paths: LandingPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing the files of ``paths.incoming``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    # Uploads may arrive in any folder layout and with any modification time.
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    raw = reader.parquet(paths.incoming)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(UPLOAD_ROW)  # an upload may be sent twice in one batch
        write_landing(rows, paths.table, paths.quarantine)
        audit = audit_rows(rows).withColumn("batch_id", F.lit(batch_id))
        audit.write.mode("overwrite").parquet(f"{paths.audit}/batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(land).option("checkpointLocation", f"{paths.checkpoints}/landing")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def run_landing_until_idle(spark: SparkSession, paths: LandingPaths, max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived, then stop (a restartable batch of the stream)."""
    start_landing(spark, paths, max_files_per_trigger, available_now=True).awaitTermination()
