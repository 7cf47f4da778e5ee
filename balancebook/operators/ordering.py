"""Skew-proof running totals and positions.

A running balance is a cumulative sum ordered within a group such as
(company, year, account). The plain window ``sum().over(partitionBy(group))``
puts a whole group in one task; one control account or one one-time partner
can hold a large share of all lines, and AQE does not split window
partitions. Here the order is ``(coarse..., seq)`` where ``seq`` is a unique
integer (the input's ``line_seq``), and the running total is assembled from
three bounded pieces, all keyed on data so every evaluation agrees:

* chunk: rows of one (group, coarse value) with the same ``seq >> 20``; a
  chunk is a contiguous run of the order and holds at most 2^20 rows;
* chunk offsets: totals of the earlier chunks of the same (group, coarse)
  value, from a partially aggregated chunk table;
* coarse offsets: totals of the earlier coarse values (days) of the group,
  at most one row per day.

The rows are shuffled once, on the chunk key, which the join with the
offsets and the in-chunk window share; the chunk table is partially
aggregated before its own (small) shuffle and materialized once, so the
offsets and any roll-up of it never re-read the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.operators.materialize import materialized

CHUNK_BITS = 20
_CHUNK = "__chunk"


def _internal_keys(df: DataFrame, keys: list[str], nullable: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by a (is-null flag, value-or-default) pair so plain equality matches nulls."""
    out_keys = []
    for k in keys:
        if k in nullable:
            flag, value = f"__kn_{k}", f"__kv_{k}"
            df = df.withColumn(flag, F.col(k).isNull()).withColumn(value, F.coalesce(F.col(k), F.lit("")))
            out_keys += [flag, value]
        else:
            out_keys.append(k)
    return df, out_keys


def running_totals_with_chunks(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    measures: dict[str, F.Column],
    nullable_keys: list[str] | None = None,
    chunk_bits: int = CHUNK_BITS,
    chunk_sums: dict[str, F.Column] | None = None,
    chunk_source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Running sums of ``measures`` plus the chunk table they were built from.

    The chunk table has one row per (keys, coarse order values, chunk) with
    the chunk sums of ``measures`` and of ``chunk_sums``; callers roll it up
    further (for example into months) without another pass over the rows.
    It is aggregated from ``chunk_source`` (default ``df``), which may hold
    more groups than ``df`` (for example every clean line while ``df`` holds
    the enriched lines of reported accounts): the extra groups get offsets
    that no row uses. It is materialized once, as every branch reads it.
    """
    *coarse, seq = order
    values = {f"__v{i}": expr for i, expr in enumerate(measures.values())}
    extras = {f"__x{i}": expr for i, expr in enumerate((chunk_sums or {}).values())}
    chunk_col = F.shiftright(F.col(seq), chunk_bits).alias(_CHUNK)

    source = chunk_source if chunk_source is not None else df
    src = source.select(*keys, *coarse, *[e.alias(v) for v, e in {**values, **extras}.items()], chunk_col)
    src, ikeys = _internal_keys(src, keys, nullable_keys or [])
    fine = [*ikeys, *coarse, _CHUNK]
    chunk_tot = materialized(
        src.groupBy(*fine).agg(*[F.sum(v).alias(f"{v}_c") for v in values], *[F.sum(x).alias(f"{x}_c") for x in extras])
    )

    w_chunk = Window.partitionBy(*ikeys, *coarse).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_tot.select(
        *fine, *[F.coalesce(F.sum(f"{v}_c").over(w_chunk), F.lit(0)).alias(f"{v}_co") for v in values]
    )
    if coarse:
        coarse_tot = chunk_tot.groupBy(*ikeys, *coarse).agg(*[F.sum(f"{v}_c").alias(f"{v}_g") for v in values])
        w_coarse = Window.partitionBy(*ikeys).orderBy(*coarse) if ikeys else Window.orderBy(*coarse)
        w_coarse = w_coarse.rowsBetween(Window.unboundedPreceding, -1)
        coarse_off = coarse_tot.select(
            *ikeys, *coarse, *[F.coalesce(F.sum(f"{v}_g").over(w_coarse), F.lit(0)).alias(f"{v}_go") for v in values]
        )
        offsets = offsets.join(coarse_off, [*ikeys, *coarse], "inner")
    else:
        offsets = offsets.select("*", *[F.lit(0).alias(f"{v}_go") for v in values])

    base = df.select("*", *[e.alias(v) for v, e in values.items()], chunk_col)
    base, _ = _internal_keys(base, keys, nullable_keys or [])
    # The only shuffle and sort of the rows: the in-chunk window sorts them, and
    # the offset join after it reads them in that order.
    base = base.repartition(*fine)
    w_line = Window.partitionBy(*fine).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = base.select(*df.columns, *[c for c in fine if c not in df.columns], *[F.sum(v).over(w_line).alias(f"{v}_r") for v in values])
    rows = summed.join(offsets, fine, "inner").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"{v}_r") + F.col(f"{v}_co") + F.col(f"{v}_go")).alias(name) for name, v in zip(measures, values)],
    )
    key_cols = []
    for k in keys:
        if k in (nullable_keys or []):
            key_cols.append(F.when(~F.col(f"__kn_{k}"), F.col(f"__kv_{k}")).alias(k))
        else:
            key_cols.append(F.col(k))
    chunks = chunk_tot.select(
        *key_cols,
        *coarse,
        *[F.col(f"{v}_c").alias(name) for name, v in zip(measures, values)],
        *[F.col(f"{x}_c").alias(name) for name, x in zip(chunk_sums or {}, extras)],
    )
    return rows, chunks


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    measures: dict[str, F.Column],
    nullable_keys: list[str] | None = None,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add, for each name in ``measures``, the inclusive running sum of its column
    within ``keys`` in ``order``; the last order column must be a unique integer within keys.

    Keys listed in ``nullable_keys`` match null to null. A chunk holds at most
    ``2**chunk_bits`` rows."""
    rows, _ = running_totals_with_chunks(df, keys, order, measures, nullable_keys, chunk_bits)
    return rows


def positions(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    name: str = "position",
    nullable_keys: list[str] | None = None,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """1-based position of each row within ``keys`` in ``order`` (a skew-proof row_number)."""
    return running_totals(df, keys, order, {name: F.lit(1).cast("bigint")}, nullable_keys, chunk_bits)


def positions_by_sort(df: DataFrame, keys: list[str], order: list[str], path: str, name: str = "position") -> DataFrame:
    """1-based position of each row within ``keys`` in any ``order`` (ascending, nulls last).

    The rows are sorted over all tasks and stored in the new folder ``path``.
    Each file then holds one stretch of the order, so a position is the row's
    place in its file plus the rows of its group in earlier files. The window
    below sees one row per group and file, however large a group is. Rows that
    are equal in ``keys`` and ``order`` follow one another as they are stored.
    """
    df.orderBy(*[F.col(c).asc_nulls_last() for c in [*keys, *order]]).write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__index")
    )
    stretches = stored.groupBy("__file", *keys).agg(F.count(F.lit(1)).alias("__rows"), F.min("__index").alias("__first"))
    # File names carry the number of the task that wrote them, then that of the task's file.
    task = F.regexp_extract("__file", r"part-(\d+)", 1).cast("int")
    earlier = Window.partitionBy(*keys).orderBy(task, F.length("__file"), "__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select(
        F.col("__file").alias("__of_file"),
        *[F.col(k).alias(f"__of_{k}") for k in keys],
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__offset"),
    )
    same = F.col("__file") == F.col("__of_file")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__of_{k}"))
    # One row per group and file, so the stored rows stay where they are read, in their order.
    return stored.join(F.broadcast(offsets), same).select(*df.columns, (F.col("__index") + F.col("__offset")).alias(name))
