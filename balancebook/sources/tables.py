"""Access to the accounting tables, with size checks that gate broadcast joins.

Each table is read lazily from ``<root>/<name>.parquet`` (a file or a folder of
Parquet parts, possibly partitioned by company and year). Nothing is read until
an action runs, so Catalyst prunes columns and pushes filters into the scan.
Tests and callers holding DataFrames already can pass them in directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension that is still broadcast to every executor.
# Dimensions derived from a table are never larger than the table itself, so
# counting the source table (a metadata read for plain Parquet) bounds them.
BROADCAST_MAX_ROWS = 2_000_000

TABLE_NAMES = (
    "journal_lines",
    "partner_lines",
    "opening_balances",
    "partner_openings",
    "account_chart",
    "bank_codes",
    "companies",
    "file_listings",
    "raw_journal_rows",
    "workbook_files",
)


class LedgerTables:
    """The input tables of one set of reports."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: dict[str, DataFrame] | None = None,
        broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self._counts: dict[str, int] = {}
        self.broadcast_max_rows = broadcast_max_rows
        self._whole: LedgerTables | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "LedgerTables":
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def narrowed(self, company_years: DataFrame) -> LedgerTables:
        """The same tables with only the rows of ``company_years`` (distinct company_code and report_year)."""
        by_year = ("journal_lines", "partner_lines", "opening_balances", "partner_openings")
        keys = ["company_code", "report_year"]
        part = LedgerTables(self.spark, self.root, self._frames, self.broadcast_max_rows)
        part._frames |= {name: self.table(name).join(company_years, keys, "left_semi") for name in by_year}
        part._whole = self
        return part

    def replaced(self, **frames: DataFrame) -> LedgerTables:
        """The same tables with ``frames`` in place of those of their names."""
        return LedgerTables(self.spark, self.root, self._frames | frames, self.broadcast_max_rows)

    def row_count(self, name: str) -> int:
        """Rows of a table; for narrowed tables those of the whole one, which bound them."""
        if self._whole is not None:
            return self._whole.row_count(name)
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def bounded(self, name: str, factor: int = 1) -> bool:
        """True when ``factor`` rows per row of ``name`` are few enough to broadcast."""
        return self.row_count(name) * factor <= self.broadcast_max_rows

    def dim(self, df: DataFrame, source: str, factor: int = 1) -> DataFrame:
        """Mark ``df`` for broadcast if it is bounded by ``factor`` rows per row of table ``source``.

        Above the bound the hint is left out and Spark plans a shuffle join;
        AQE can still switch to a broadcast at run time from measured sizes.
        """
        return F.broadcast(df) if self.bounded(source, factor) else df

    journal_lines = property(lambda self: self.table("journal_lines"))
    partner_lines = property(lambda self: self.table("partner_lines"))
    opening_balances = property(lambda self: self.table("opening_balances"))
    partner_openings = property(lambda self: self.table("partner_openings"))
    account_chart = property(lambda self: self.table("account_chart"))
    bank_codes = property(lambda self: self.table("bank_codes"))
    companies = property(lambda self: self.table("companies"))
    file_listings = property(lambda self: self.table("file_listings"))
    raw_journal_rows = property(lambda self: self.table("raw_journal_rows"))
    workbook_files = property(lambda self: self.table("workbook_files"))
