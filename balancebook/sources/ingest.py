"""Ingest of uploaded extract workbooks: typed conversion of raw text cells,
landing as a partitioned journal table, audit of unreadable and mistyped files.

Uploaded workbooks arrive as rows of text cells (first sheet, one row per
spreadsheet row, with the file path and row number). Every conversion is a
native expression over one cell: a cell that does not parse becomes null and
never affects another cell or row.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancebook.functions.columns import MONEY, path_segment, trim_all
from balancebook.operators.ordering import positions
from balancebook.sources.export import by_company_year
from balancebook.sources.scans import JOURNAL_LINE_COLUMNS

# Columns converted to a type other than text.
TYPED_COLUMNS = ["fiscal_year", "account", "posting_date", "amount", "entry_date", "entry_time"]

# Spreadsheet serial day numbers count from this date.
SERIAL_DATE_EPOCH = "1899-12-30"

DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
SERIAL_DAY = r"^\d{1,6}$"
CLOCK_TIME = r"^(\d{1,2}):(\d{2}):(\d{2})$"


def _integer_part_text(t: Column) -> Column:
    """Integer part of a decimal-number text, without leading zeros, '-' kept unless zero."""
    digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?(\d*)", 1), r"^0+", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    negative = F.regexp_extract(t, r"^([+-]?)", 1) == "-"
    return F.when(negative & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def canonical_code(cell: Column) -> Column:
    """Account code as text: '411100.0' and '0411100' give '411100'; non-numbers are kept as they are."""
    t = trim_all(cell)
    return F.when(cell.isNull(), F.lit(None).cast("string")).when(t.rlike(DECIMAL_NUMBER), _integer_part_text(t)).otherwise(cell)


def whole_number(cell: Column) -> Column:
    """Integer of a decimal-number text ('2024.0' gives 2024), else null."""
    t = trim_all(cell)
    return F.when(t.rlike(DECIMAL_NUMBER), _integer_part_text(t).try_cast("int"))


def sheet_date(cell: Column) -> Column:
    """Day-first d/M/yyyy, ISO yyyy-MM-dd or a serial day number; impossible dates give null."""
    t = trim_all(cell)
    day = F.regexp_extract(t, DAY_FIRST_DATE, 1)
    month = F.regexp_extract(t, DAY_FIRST_DATE, 2)
    year = F.regexp_extract(t, DAY_FIRST_DATE, 3)
    day_first_iso = F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
    return (
        F.when(t.rlike(DAY_FIRST_DATE), F.try_to_date(day_first_iso, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(SERIAL_DAY), F.date_add(F.lit(SERIAL_DATE_EPOCH).cast("date"), t.try_cast("int")))
    )


def clock_time(cell: Column) -> Column:
    """'H:mm:ss' or 'HH:mm:ss' within a day, as 'HH:mm:ss'; else null."""
    t = trim_all(cell)
    h = F.regexp_extract(t, CLOCK_TIME, 1)
    m = F.regexp_extract(t, CLOCK_TIME, 2)
    s = F.regexp_extract(t, CLOCK_TIME, 3)
    valid = t.rlike(CLOCK_TIME) & (h.try_cast("int") <= 23) & (m.try_cast("int") <= 59) & (s.try_cast("int") <= 59)
    return F.when(valid, F.concat(F.lpad(h, 2, "0"), F.lit(":"), m, F.lit(":"), s))


def sheet_amount(cell: Column) -> Column:
    """Decimal number with '.' as separator, rounded half away from zero to cents; else null."""
    t = trim_all(cell)
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(DECIMAL_NUMBER), F.round(exact, 2).try_cast(MONEY))


def typed_cells() -> dict[str, Column]:
    """Conversion of each typed journal column from its raw text cell."""
    return {
        "fiscal_year": whole_number(F.col("fiscal_year")),
        "account": canonical_code(F.col("account")),
        "posting_date": sheet_date(F.col("posting_date")),
        "amount": sheet_amount(F.col("amount")),
        "entry_date": sheet_date(F.col("entry_date")),
        "entry_time": clock_time(F.col("entry_time")),
    }


def conformed(raw: DataFrame) -> DataFrame:
    """Raw rows with every journal column converted to its declared type."""
    typed = typed_cells()
    cols = [typed[c].alias(c) if c in typed else F.col(c) for c in JOURNAL_LINE_COLUMNS]
    return raw.select("raw_id", "source_file", "source_row", *cols)


def conform_schema(raw: DataFrame) -> DataFrame:
    c = conformed(raw)
    return c.select(
        "raw_id", "fiscal_year", "account", "posting_date", "amount", "entry_date", "entry_time", "text", "reference"
    )


def normalize_codes(raw: DataFrame) -> DataFrame:
    return raw.select(
        "raw_id", canonical_code(F.col("account")).alias("account"), whole_number(F.col("fiscal_year")).alias("fiscal_year")
    )


def parse_dates(raw: DataFrame) -> DataFrame:
    return raw.select(
        "raw_id",
        sheet_date(F.col("posting_date")).alias("posting_date"),
        sheet_date(F.col("entry_date")).alias("entry_date"),
        clock_time(F.col("entry_time")).alias("entry_time"),
    )


LANDED_COLUMNS = [
    "line_seq", "company_code", "report_year", "fiscal_year", "account", "group_account", "posting_date",
    "document_no", "amount", "text", "reference", "doc_type", "offset_account", "entry_date", "entry_time",
    "source_file", "source_row",
]
# Columns written to the landed table: the journal line schema.
LANDED_TABLE_COLUMNS = [
    "line_seq", "company_code", "company_name", "fiscal_year", "group_account", "group_account_name", "account",
    "posting_date", "document_no", "amount", "text", "reference", "doc_type", "offset_account", "doc_type_name",
    "entry_date", "entry_time", "user_id", "report_year", "source_file", "source_row",
]
# What tells the rows of all uploads apart.
UPLOAD_ROW = ["source_file", "source_row"]
LANDED_SCHEMA = (
    "line_seq bigint, company_name string, fiscal_year int, group_account string, group_account_name string, account string, "
    "posting_date date, document_no string, amount decimal(18,2), text string, reference string, doc_type string, "
    "offset_account string, doc_type_name string, entry_date date, entry_time string, user_id string, source_file string, "
    "source_row int, company_code string, report_year int"
)


def with_folder_keys(df: DataFrame) -> DataFrame:
    """Folder company and year of ``<tree>/<company>/<year>/<file>`` paths."""
    return df.withColumn("folder_company", path_segment(F.col("source_file"), 2)).withColumn(
        "folder_year", path_segment(F.col("source_file"), 3).try_cast("int")
    )


def split_misfiled(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose trimmed company cell equals the folder company, the others).

    Kept rows carry the folder company and year as company_code and
    report_year, the partition keys of the landed table.
    """
    c = with_folder_keys(conformed(raw))
    own = F.coalesce(trim_all(F.col("company_code")) == F.col("folder_company"), F.lit(False))
    kept = c.where(own).withColumn("company_code", F.col("folder_company")).withColumn("report_year", F.col("folder_year"))
    return kept.drop("folder_company", "folder_year"), c.where(~own)


def landed_rows(raw: DataFrame) -> DataFrame:
    """Kept upload rows as journal lines, numbered 1.. in (source_file, source_row) order."""
    kept, _ = split_misfiled(raw)
    numbered = positions(kept, [], ["source_file", "source_row"], "line_seq")
    return numbered.select(*LANDED_TABLE_COLUMNS)


class UnparsableCells(ValueError):
    """Raised by a strict landing when some typed cells do not parse."""


def mistyped_cells(raw: DataFrame) -> DataFrame:
    """Per file and typed column, the count of non-blank cells that do not parse (only counts above 0)."""
    typed = typed_cells()
    cells = raw.select(
        "source_file", *[F.col(x).alias(f"__raw_{x}") for x in TYPED_COLUMNS], *[typed[x].alias(x) for x in TYPED_COLUMNS]
    )
    counts = cells.groupBy("source_file").agg(
        *[
            F.count_if(F.col(f"__raw_{x}").isNotNull() & (trim_all(F.col(f"__raw_{x}")) != "") & F.col(x).isNull()).alias(x)
            for x in TYPED_COLUMNS
        ]
    )
    pairs = F.array(*[F.struct(F.lit(x).alias("column"), F.col(x).alias("bad_cells")) for x in TYPED_COLUMNS])
    return counts.select("source_file", F.inline(pairs)).where(F.col("bad_cells") > 0)


def stored_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path`` with its declared types, or no rows if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed journal table; codes such as ``0100`` stay text."""
    return stored_rows(spark, table_path, LANDED_SCHEMA)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the ``rows`` whose ``keys`` the table at ``path`` does not have yet."""
    seen = stored_rows(rows.sparkSession, path, rows.schema).select(*keys).distinct()
    rows.join(seen, keys, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


# Per batch and file: its rows, whether some may have been landed before, and the batch's last line number.
LOG_SCHEMA = "source_file string, n_rows bigint, seen_before boolean, last_line bigint, batch string, finished boolean"


def _landed_before(table: DataFrame, files: DataFrame) -> DataFrame:
    """The landed upload rows of ``files``, looked up in their own company-years only."""
    folders = with_folder_keys(files).select("folder_company", "folder_year").distinct().collect()
    places = [(F.col("company_code") == c) & (F.col("report_year") == y) for c, y in folders if c is not None and y is not None]
    return table.where(reduce(Column.__or__, places, F.lit(False))).select(*UPLOAD_ROW)


def write_landing(
    raw: DataFrame, table_path: str, quarantine_path: str, strict: bool = False, audit: DataFrame | None = None, audit_path: str | None = None
) -> DataFrame:
    """Land uploads: typed rows partitioned by company and year, misfiled rows set aside, problems listed.

    A log beside the table (``<table_path>_log``) has one row per landed file, so
    a batch is compared with that and never reads the landed lines. Files enter
    the log before their lines are written and are marked as finished after that.
    Only a file that was left unfinished, or comes again with more rows, is
    looked up in its own company-year, and just its missing rows are added. New
    lines are numbered after the last batch's.

    By default a cell that does not parse is landed as null (and reported by
    ``audit``, see ``ingest_audit``); with ``strict`` the landing stops before
    writing anything. Returns the whole landed table.
    """
    spark = raw.sparkSession
    if strict:
        bad = mistyped_cells(raw)
        count = bad.count()
        if count:
            listed = "; ".join(f"{r.source_file} {r.column}: {r.bad_cells}" for r in bad.limit(20).collect())
            raise UnparsableCells(f"{count} columns of files with cells that do not parse, such as {listed}")
    log_path = f"{table_path}_log"
    log = stored_rows(spark, log_path, LOG_SCHEMA)
    last = log.agg(F.max("last_line")).first()[0]
    unlogged = False
    if last is None:  # nothing landed yet, or a table from before there was a log
        last = read_landed(spark, table_path).agg(F.max("line_seq")).first()[0] or 0
        unlogged = last > 0
    known = log.groupBy("source_file").agg(F.coalesce(F.max(F.when(F.col("finished"), F.col("n_rows"))), F.lit(0)).alias("done"))
    arrived = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    open_files = (
        arrived.join(known, "source_file", "left").where(F.col("done").isNull() | (F.col("done") < F.col("n_rows")))
        .select("source_file", "n_rows", (F.col("done").isNotNull() | F.lit(unlogged)).alias("seen_before"))
    )
    most, _ = split_misfiled(raw.join(open_files, "source_file", "left_semi"))
    entry = open_files.withColumn("last_line", F.lit(last + most.count()))
    batch = f"{log_path}/batch={uuid.uuid4().hex}"
    entry.write.parquet(f"{batch}/finished=false")

    files = spark.read.schema(entry.schema).parquet(f"{batch}/finished=false")
    new = raw.join(files, "source_file", "left_semi")
    again = files.where("seen_before")
    repeated = not again.isEmpty()
    if repeated:
        new = new.join(_landed_before(read_landed(spark, table_path), again), UPLOAD_ROW, "left_anti").select(*raw.columns)
    rows = landed_rows(new).withColumn("line_seq", F.col("line_seq") + last)
    by_company_year(rows).write.mode("append").partitionBy("company_code", "report_year").parquet(table_path)
    _, misfiled = split_misfiled(new)
    if repeated:
        append_new(misfiled, quarantine_path, UPLOAD_ROW)
    else:
        misfiled.write.mode("append").parquet(quarantine_path)
    if audit is not None and audit_path:
        append_new(audit, audit_path, ["source_file"])
    files.write.parquet(f"{batch}/finished=true")
    return read_landed(spark, table_path)


def ingest_audit(raw: DataFrame, listings: DataFrame, tree: str = "NEW_EXTRACTS") -> DataFrame:
    """Problems of the uploads in the latest listing: unreadable files, missing columns, mistyped cells."""
    latest = listings.where(F.col("listed_at") == listings.select(F.max("listed_at")).scalar())
    files = latest.where(F.col("path").startswith(f"{tree}/")).select(F.col("path").alias("source_file")).distinct()

    unreadable = files.join(raw.select("source_file").distinct(), "source_file", "left_anti").select(
        "source_file",
        F.lit("unreadable").alias("issue"),
        F.lit(None).cast("string").alias("column"),
        F.lit(None).cast("bigint").alias("bad_cells"),
    )

    typed = typed_cells()
    cells = raw.select(
        "source_file",
        *[F.col(x).alias(f"__raw_{x}") for x in JOURNAL_LINE_COLUMNS],
        *[typed[x].alias(x) for x in TYPED_COLUMNS],
    )
    per_file = cells.groupBy("source_file").agg(
        *[F.count(F.col(f"__raw_{x}")).alias(f"__n_{x}") for x in JOURNAL_LINE_COLUMNS],
        *[
            F.count_if(
                F.col(f"__raw_{x}").isNotNull() & (trim_all(F.col(f"__raw_{x}")) != "") & F.col(x).isNull()
            ).alias(f"__bad_{x}")
            for x in TYPED_COLUMNS
        ],
    )
    missing = per_file.select(
        "source_file",
        F.inline(F.array(*[F.struct(F.lit(x).alias("column"), F.col(f"__n_{x}").alias("n")) for x in JOURNAL_LINE_COLUMNS])),
    ).where(F.col("n") == 0).select(
        "source_file", F.lit("missing_column").alias("issue"), "column", F.lit(None).cast("bigint").alias("bad_cells")
    )
    mistyped = per_file.select(
        "source_file",
        F.inline(F.array(*[F.struct(F.lit(x).alias("column"), F.col(f"__bad_{x}").alias("n")) for x in TYPED_COLUMNS])),
    ).where(F.col("n") > 0).select(
        "source_file", F.lit("mistyped").alias("issue"), "column", F.col("n").cast("bigint").alias("bad_cells")
    )
    problems = missing.unionByName(mistyped).join(files, "source_file", "left_semi")
    return unreadable.unionByName(problems)


def union_extracts(journal_lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed journal lines plus the kept upload rows, duplicates included.

    origin tells the two apart; id is the line's ``line_seq`` or the upload row's ``raw_id``.
    """
    columns = ["company_code", "report_year", "account", "posting_date", "document_no", "amount", "source_file"]
    kept, _ = split_misfiled(raw)
    landed = journal_lines.select(F.lit("landed").alias("origin"), F.col("line_seq").alias("id"), *columns)
    return landed.unionByName(kept.select(F.lit("upload").alias("origin"), F.col("raw_id").alias("id"), *columns))
