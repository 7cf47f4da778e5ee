"""Materialization of small intermediates that several plan branches read.

Spark prunes columns separately for each consumer of a DataFrame, so a
shared intermediate read by branches needing different columns is recomputed
from the inputs for each of them. Bounded intermediates (per-account,
per-day or per-company aggregates) are cheaper computed once: they are
written as a Parquet table under the session's checkpoint folder (shared
storage on a cluster, ``spark.checkpoint.dir``) and read back, which also
cuts their lineage, so later stages never recompute them from the inputs or
depend on executors that may be lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def checkpoint_folder(df: DataFrame) -> str | None:
    spark = df.sparkSession
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back.

    Without a checkpoint folder the DataFrame is returned as it is and each
    consumer recomputes it.
    """
    folder = checkpoint_folder(df)
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/balancebook-intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    # The schema is known: reading it back needs no pass over the file footers.
    return df.sparkSession.read.schema(df.schema).parquet(path)
