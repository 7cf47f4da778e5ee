"""Running totals in a given order without a single-task sort.

Rows carry a bucket number that never decreases in the wanted order and spreads
them evenly. Sums per bucket are accumulated over the buckets, which are few;
the rest is a window over one bucket, so no task holds more than a bucket even
when a single group has most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 50_000


def buckets_for(rows: int) -> int:
    """Number of buckets that hold about BUCKET_ROWS rows each."""
    return max(1, -(-rows // BUCKET_ROWS))


def unit_hash(*cols: Column | str) -> Column:
    """A pseudorandom double from 0 up to (not including) 1, equal for equal values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(float(1 << 53))


def running_total(df: DataFrame, groups: list[str], bucket: str, order: list[Column], value: Column, into: str) -> DataFrame:
    """``df`` with column ``into``: the sum of ``value`` over the rows of the group that come before.

    ``groups`` must not be null. ``df`` is read twice, so pass a stored table.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(bases, keys)
        .withColumn(into, F.col("_base") + F.col("_inside"))
        .drop("_base", "_inside")
    )
