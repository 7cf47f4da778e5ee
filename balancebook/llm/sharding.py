"""Shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: documents are shuffled by a seeded hash
and ranked within their source; the rank as a fraction of the source's size puts
all sources on one scale from 0 to 1. Sorted by it, any stretch of the corpus
holds each source in proportion, so equal cuts give shards that match the mixture
and whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.positions import buckets_for, running_total, unit_hash
from balancebook.llm.storage import saved


def stratified_shards(rows: DataFrame, source_col: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with shard (0 to ``shards`` - 1) and slot (its place in the shard, from 0 without gaps).

    A null source is a source of its own. Equal rows are told apart only by
    their places, so it does not matter which of them goes where. Fewer rows
    than shards leave shards empty; an empty table gives no rows. Columns of
    ``rows`` called shard or slot are replaced. ``rows`` is
    stored once in the shared folder, so keep large columns such as texts out
    of it and join them by key.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    values = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    keyed = rows.select(values, F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("stratum"))
    drawn = saved(keyed.withColumn("draw", unit_hash(F.lit(seed), "row")), "shard-rows")
    total = drawn.count()
    buckets = F.lit(buckets_for(total))

    drawn = drawn.withColumn("bucket", F.floor(F.col("draw") * buckets))
    ranked = running_total(drawn, ["stratum"], "bucket", [F.col("draw"), F.col("row")], F.lit(1), "rank")
    sizes = drawn.groupBy("stratum").agg(F.count("*").alias("size"))
    # Each source starts at a place of its own within its first step, so that small sources spread out too.
    share = (F.col("rank") + unit_hash(F.lit(seed), "stratum")) / F.col("size")
    spread = saved(
        ranked.drop("bucket").join(sizes, "stratum").withColumn("share", share)
        .withColumn("bucket", F.floor(F.col("share") * buckets)).select("row", "stratum", "draw", "share", "bucket"),
        "shard-shares",
    )
    placed = running_total(spread, [], "bucket", [F.col("share"), F.col("draw"), F.col("stratum"), F.col("row")], F.lit(1), "place")
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"place * {shards}L div {max(total, 1)}L")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return (
        placed.withColumn("shard", shard)
        .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
    )
