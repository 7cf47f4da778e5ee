"""Spark session settings for running the reports.

On a cluster the session comes from the launcher (spark-submit) and only the
SQL settings below matter; ``local_session`` is for a single machine.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings every report relies on: ANSI arithmetic, UTC dates, AQE for
# run-time coalescing, skew-join splitting and broadcast conversion.
REPORT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in REPORT_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A local session with the UI off and shuffle partitions sized to the cores."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("balancebook")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for k, v in {**REPORT_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``, set by whoever runs the session.

    Jobs that write tables put them under this folder unless the caller names a
    path. Without the setting a session on a single machine uses its table
    warehouse; on a cluster that may be each machine's own disk, so it is refused.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir to storage that all executors share")
    return path.rstrip("/")
