"""Connected components of a link table, found by rounds of joins.

Each round points every node's neighbours at the smallest node it knows (the
"large star", then the "small star" step), until nothing changes; the number of
rounds grows with the logarithm of the longest chain. Each round's links are
written to the shared folder, which keeps plans short and survives lost
executors. No links or components pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.llm.storage import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is linked to, over any number of steps) for all nodes in ``links`` (a, b).

    Links between a node and itself don't count; repeated links and either
    direction are fine. No links give no rows.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(roots, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(roots.select("a", F.col("m").alias("b"))).distinct()
        )
        links = saved(small, "links")
        last, state = state, _state(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
