"""Request scope shared by every report: month range and optional company/year filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statutory account given to opening rows whose account cell is empty.
UNMAPPED_ACCOUNT = "OHADA VIDES"

# Company and report year: every join, aggregate and window carries these.
K = ["company_code", "report_year"]


@dataclass(frozen=True)
class Scope:
    """Months ``first_month``..``last_month`` of each report year.

    ``companies`` and ``years`` narrow the request; as literal filters they
    reach the Parquet scan (and prune partitions of a table partitioned by
    company and year).
    """

    first_month: int = 1
    last_month: int = 12
    companies: tuple[str, ...] | None = None
    years: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.first_month <= self.last_month <= 12:
            raise ValueError(f"bad month range {self.first_month}..{self.last_month}")

    def start(self, year: Column) -> Column:
        """First day of the first month of ``year``."""
        return F.make_date(year, F.lit(self.first_month), F.lit(1))

    def end(self, year: Column) -> Column:
        """Last day of the last month of ``year``."""
        return F.last_day(F.make_date(year, F.lit(self.last_month), F.lit(1)))

    def narrow(self, df):
        """Apply the optional company and year filters to a table carrying K."""
        if self.companies is not None:
            df = df.where(F.col("company_code").isin(list(self.companies)))
        if self.years is not None:
            df = df.where(F.col("report_year").isin(list(self.years)))
        return df

    def with_months(self, first_month: int, last_month: int) -> "Scope":
        return Scope(first_month, last_month, self.companies, self.years)
