"""Tables written once to the cluster's shared folder and read back.

Values that later steps must all agree on (row positions, counts, drawn
samples) are written before they are used: a lost executor then leads to a
second read, never to a second, different computation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from balancebook.session import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back with the same schema."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
