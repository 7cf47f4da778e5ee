"""Extract files that were copied within their folder, so that every report counts their lines twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.functions.columns import credit_part, debit_part, sum_money

# What makes two lines the same, whatever file and order they stand in.
COMPARED = ["document_no", "posting_date", "group_account", "account", "amount"]


def copied_extracts(journal_lines: DataFrame) -> DataFrame:
    """Files that hold the same lines, each equally often, as another file of their folder with earlier lines.

    Each file shrinks to a fingerprint that does not depend on the order of its
    lines and counts repeats. Only files whose fingerprints agree are compared
    line by line, with the earliest of them, which is the original.
    """
    # Nulls are marked, as hashing alone would skip them.
    marked = [c for name in COMPARED for c in (F.col(name), F.col(name).isNull())]
    prints = [F.sum(F.xxhash64(F.lit(i), *marked).cast("decimal(20,0)")).alias(f"print_{i}") for i in (1, 2)]
    files = journal_lines.groupBy("source_file").agg(
        F.min("line_seq").alias("first_line"),
        F.count(F.lit(1)).alias("n_lines"),
        sum_money(debit_part(F.col("amount"))).alias("debit"),
        sum_money(credit_part(F.col("amount"))).alias("credit"),
        *prints,
    )
    alike = Window.partitionBy(F.regexp_extract("source_file", "(?s)^(.*)/", 1), "n_lines", "print_1", "print_2")
    suspects = files.select(
        "source_file", "n_lines", "debit", "credit",
        F.min_by("source_file", "first_line").over(alike).alias("original_file"), F.count(F.lit(1)).over(alike).alias("n_alike"),
    ).where(F.col("n_alike") > 1)

    counted = (
        journal_lines.select("source_file", *COMPARED)
        .join(suspects.select("source_file", "original_file"), "source_file")
        .groupBy("original_file", "source_file", *COMPARED).agg(F.count(F.lit(1)).alias("n"))
    )
    original_n = F.max(F.when(F.col("source_file") == F.col("original_file"), F.col("n"))).over(Window.partitionBy("original_file", *COMPARED))
    # Files of one set have equally many lines, so nothing is left over in the original either.
    same = counted.withColumn("same", F.col("n").eqNullSafe(original_n)).groupBy("source_file").agg(F.min("same").alias("same")).where("same")
    copies = suspects.where(F.col("source_file") != F.col("original_file"))
    return copies.join(same, "source_file", "left_semi").select("source_file", "original_file", "n_lines", "debit", "credit")
