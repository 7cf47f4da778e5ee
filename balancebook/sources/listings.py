"""Change detection over listings of the source folders.

A listing holds one row per file (path, size, modification time) at a listing
time. Files group into input sets: a folder tree with a company and a year.
Each set gets an order-independent fingerprint built from per-file hashes
summed in an aggregate, so it is computed with partial aggregation and no
group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancebook.functions.columns import path_segment

SET_KEYS = ["tree", "company_code", "report_year"]


def input_set_columns(path: Column) -> list[Column]:
    """Tree, company and year of a listed path.

    Line trees (``ALL_*`` and ``NEW_EXTRACTS``) file by folder:
    ``<tree>/<company>/<year>/<file>``. Opening trees name the file
    ``... <company> <year>[ lotNNN].xlsx``: the last two words before the
    extension, skipping a trailing lot number.
    """
    tree = path_segment(path, 1)
    by_folder = tree.startswith("ALL_") | (tree == "NEW_EXTRACTS")
    file_name = F.try_element_at(F.split(path, "/"), F.lit(-1))
    stem = F.regexp_replace(file_name, r"(?i)\.xlsx$", "")
    stem = F.regexp_replace(stem, r"\s+lot\d+$", "")
    words = F.split(F.trim(stem), r"\s+")
    company = F.when(by_folder, path_segment(path, 2)).otherwise(F.try_element_at(words, F.lit(-2)))
    year = F.when(by_folder, path_segment(path, 3)).otherwise(F.try_element_at(words, F.lit(-1)))
    return [tree.alias("tree"), company.alias("company_code"), year.try_cast("int").alias("report_year")]


def _file_hash(seed: str) -> Column:
    """64-bit hash of (path, modification time, size) as an unsigned decimal."""
    h = F.xxhash64(F.lit(seed), F.col("path"), F.col("modified_at"), F.col("size_bytes"))
    return h.cast("decimal(38,0)") + F.when(h < 0, F.lit("18446744073709551616").cast("decimal(38,0)")).otherwise(F.lit(0))


def source_fingerprints(listings: DataFrame) -> DataFrame:
    """Per (listing time, input set): file count, total bytes and fingerprint.

    The fingerprint is the file count and two independent 64-bit sums of
    per-file hashes (modulo 2^64), so equal file sets always give equal
    fingerprints regardless of row order, and different sets differ except
    with negligible probability.
    """
    files = listings.select("listed_at", "path", "size_bytes", "modified_at", *input_set_columns(F.col("path")))
    modulus = F.lit("18446744073709551616").cast("decimal(38,0)")
    agg = files.groupBy("listed_at", *SET_KEYS).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum(_file_hash("a")).alias("__a"),
        F.sum(_file_hash("b")).alias("__b"),
    )
    fingerprint = F.concat_ws(
        "-",
        F.col("file_count").cast("string"),
        F.pmod(F.col("__a"), modulus).cast("decimal(20,0)").cast("string"),
        F.pmod(F.col("__b"), modulus).cast("decimal(20,0)").cast("string"),
    )
    return agg.select(
        "listed_at", *SET_KEYS, F.col("file_count").cast("bigint"), F.col("total_bytes").cast("bigint"),
        fingerprint.alias("fingerprint"),
    )


def changed_company_years(listings: DataFrame) -> DataFrame:
    """Input sets whose fingerprints differ between the earliest and the latest listing.

    change is 'added', 'removed' or 'modified'; n_changed_files counts paths
    added, removed, or with another size or modification time.
    """
    bounds = listings.select(F.min("listed_at").alias("lo"), F.max("listed_at").alias("hi"))
    earliest = listings.where(F.col("listed_at") == bounds.select("lo").scalar())
    latest = listings.where(F.col("listed_at") == bounds.select("hi").scalar())

    fp = source_fingerprints(listings)
    old = fp.join(earliest.select("listed_at").distinct(), "listed_at", "left_semi").select(
        *SET_KEYS, F.col("fingerprint").alias("old_fp")
    )
    new = fp.join(latest.select("listed_at").distinct(), "listed_at", "left_semi").select(
        *SET_KEYS, F.col("fingerprint").alias("new_fp")
    )
    sets = _null_safe_full(old, new, SET_KEYS)
    sets = sets.where(~F.col("old_fp").eqNullSafe(F.col("new_fp")))

    old_files = earliest.select("path", F.col("size_bytes").alias("os"), F.col("modified_at").alias("om"))
    new_files = latest.select("path", F.col("size_bytes").alias("ns"), F.col("modified_at").alias("nm"))
    files = old_files.join(new_files, "path", "full_outer")
    changed = files.where(~(F.col("os").eqNullSafe(F.col("ns")) & F.col("om").eqNullSafe(F.col("nm"))))
    counts = changed.select(*input_set_columns(F.col("path"))).groupBy(*SET_KEYS).agg(
        F.count(F.lit(1)).alias("n_changed_files")
    )
    joined = _null_safe_left(sets, counts, SET_KEYS)
    change = (
        F.when(F.col("old_fp").isNull(), F.lit("added"))
        .when(F.col("new_fp").isNull(), F.lit("removed"))
        .otherwise(F.lit("modified"))
    )
    return joined.select(
        *SET_KEYS, change.alias("change"), F.coalesce(F.col("n_changed_files"), F.lit(0)).cast("bigint").alias("n_changed_files")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    j = left.join(r, cond, how)
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )


def _null_safe_full(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return _null_safe_join(left, right, keys, "full_outer")


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return _null_safe_join(left, right, keys, "left")
