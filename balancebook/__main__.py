"""Command line: run one job over a folder of input tables and write its result.

    python -m balancebook trial_balance /data/ledger /data/out/trial_balance
    python -m balancebook general_ledger /data/ledger /data/out/gl --first-month 1 --last-month 6
    python -m balancebook journal_voucher /data/ledger /data/out/jv --companies QA10 --years 2024 --documents 4900012

The result is written as Parquet, partitioned by company and year when it
has those columns (one folder per company-year), with dynamic partition
overwrite so a rerun replaces only the company-years it produced.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from balancebook import jobs
from balancebook.session import configure

PARTITION_COLUMNS = ["company_code", "report_year"]


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "run_folder"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="balancebook", description="Run a ledger job and write its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--first-month", type=int, default=None)
    parser.add_argument("--last-month", type=int, default=None)
    parser.add_argument("--companies", nargs="+", help="company codes; all if left out")
    parser.add_argument("--years", nargs="+", type=int, help="report years; all if left out")
    parser.add_argument("--documents", nargs="+", help="document numbers of journal vouchers; all if left out")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"balancebook-{args.job}").getOrCreate())
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    given = {"m1": args.first_month, "m2": args.last_month, "companies": args.companies, "years": args.years, "documents": args.documents}
    kwargs = {k: v for k, v in given.items() if v is not None}
    unknown = sorted(kwargs.keys() - params.keys())
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    df = fn(spark, args.tables, **kwargs)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if all(c in df.columns for c in PARTITION_COLUMNS):
        writer = writer.partitionBy(*PARTITION_COLUMNS)
    writer.parquet(args.output)


if __name__ == "__main__":
    main()
