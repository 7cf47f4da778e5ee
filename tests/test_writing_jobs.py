"""Jobs that write tables: landing (batch and stream), incremental refresh and export.

All input rows here are made up for the tests, including the malformed cells.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from balancebook.plans import balances
from balancebook.plans.refresh import read_store, refresh_trial_balance, write_trial_balance_store
from balancebook.sources import ingest
from balancebook.sources.export import by_company_year, export_reports
from balancebook.sources.listings import changed_company_years
from balancebook.sources.tables import LedgerTables
from balancebook.streaming.landing import RAW_SCHEMA, LandingPaths, run_landing_until_idle
from tests.golden import tables as golden_tables


def _raw_rows():
    rows = []
    rid = 0
    uploads = {
        "NEW_EXTRACTS/C01/2024/upload_a.xlsx": [("C01", "411100", "5/1/2024", "100.005"), ("C01", "0411100", "45359", "-12")],
        "NEW_EXTRACTS/C01/2024/upload_b.xlsx": [(" C01 ", "411100.0", "31/02/2024", "N/D"), ("C02", "521001", "2024-03-01", "7")],
        "NEW_EXTRACTS/C02/2023/upload_c.xlsx": [("C02", "601100", "1/12/2023", "12.995")],
    }
    for path, cells in uploads.items():
        for i, (company, account, posting, amount) in enumerate(cells):
            rid += 1
            rows.append((rid, path, i + 2, company, "Name", "2024.0", "G1", "G name", account, posting, f"D{rid}",
                         amount, "text", None, "SA", "G2", "#N/A", "2024-01-06", "7:05:09", "U1"))
    return rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_batch_landing_is_idempotent(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    first = ingest.write_landing(raw, f"{scratch}/t", f"{scratch}/q").collect()
    again = ingest.write_landing(raw, f"{scratch}/t", f"{scratch}/q").collect()
    assert sorted(first) == sorted(again)
    assert len(first) == 4  # the C02 row filed under C01 is set aside
    quarantined = spark.read.parquet(f"{scratch}/q").collect()
    assert [(r.company_code, r.source_file) for r in quarantined] == [("C02", "NEW_EXTRACTS/C01/2024/upload_b.xlsx")]
    by_row = {(r.source_file[-6:], r.source_row): r for r in first}
    a1 = by_row[("a.xlsx", 2)]
    assert (a1.account, str(a1.posting_date), str(a1.amount), a1.company_code, a1.report_year) == (
        "411100", "2024-01-05", "100.01", "C01", 2024)
    b1 = by_row[("b.xlsx", 2)]
    assert (b1.account, b1.posting_date, b1.amount) == ("411100", None, None)
    assert sorted(r.line_seq for r in first) == [1, 2, 3, 4]


def test_later_deliveries_keep_earlier_ones(spark, scratch):
    """Two uploads of one company and year arrive one after the other; the company code has a leading zero."""
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA).withColumns({
        "source_file": F.replace("source_file", F.lit("C01"), F.lit("0100")), "company_code": F.replace("company_code", F.lit("C01"), F.lit("0100")),
    })
    audit = ingest.mistyped_cells(raw)
    first = F.col("source_file").endswith("upload_a.xlsx")
    for part in (first, ~first, F.lit(True)):
        landed = ingest.write_landing(raw.where(part), f"{scratch}/t", f"{scratch}/q", audit=audit.where(part), audit_path=f"{scratch}/a")
    rows = landed.orderBy("line_seq").collect()
    assert [(r.line_seq, r.company_code, r.source_file[-6:]) for r in rows] == [
        (1, "0100", "a.xlsx"), (2, "0100", "a.xlsx"), (3, "0100", "b.xlsx"), (4, "C02", "c.xlsx")]
    assert spark.read.parquet(f"{scratch}/q").count() == 1
    assert sorted(spark.read.parquet(f"{scratch}/a").collect()) == sorted(audit.collect())


def test_later_batches_do_not_read_landed_lines(spark, scratch, monkeypatch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    looked_up = []
    original = ingest._landed_before
    monkeypatch.setattr(ingest, "_landed_before", lambda table, files: looked_up.append(files.collect()) or original(table, files))
    first = F.col("source_file").endswith("upload_a.xlsx")
    for part in (first, ~first, F.lit(True)):
        landed = ingest.write_landing(raw.where(part), f"{scratch}/t", f"{scratch}/q")
    assert landed.count() == 4 and not looked_up
    # One file comes again with a row more: only that file is looked up, and only the row added.
    longer = raw.where(first).unionByName(raw.where(first).limit(1).withColumn("source_row", F.lit(9)))
    assert ingest.write_landing(longer, f"{scratch}/t", f"{scratch}/q").count() == 5
    assert [[r.source_file[-6:] for r in files] for files in looked_up] == [["a.xlsx"]]


def test_landing_after_a_stop_adds_only_what_is_missing(spark, scratch, monkeypatch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # after the lines of one file are written, before the log is closed
        m.setattr(ingest, "append_new", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            part = raw.where(F.col("source_file").endswith("upload_b.xlsx"))
            ingest.write_landing(part, f"{scratch}/t", f"{scratch}/q", audit=ingest.mistyped_cells(part), audit_path=f"{scratch}/a")
    landed = ingest.write_landing(raw, f"{scratch}/t", f"{scratch}/q").collect()
    assert sorted((r.source_file[-6:], r.source_row) for r in landed) == [("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2), ("c.xlsx", 2)]
    assert len({r.line_seq for r in landed}) == 4
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_a_table_without_a_log_is_continued(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    first = raw.where(F.col("source_file").endswith("upload_a.xlsx"))
    ingest.landed_rows(first).write.partitionBy("company_code", "report_year").parquet(f"{scratch}/t")
    landed = ingest.write_landing(raw, f"{scratch}/t", f"{scratch}/q").collect()
    assert sorted(r.line_seq for r in landed) == [1, 2, 3, 4]


def test_a_change_within_a_second_is_seen(spark):
    path = "ALL_TRANSACTIONS/C01/2024/a.xlsx"
    rows = [(path, "2025-03-01 06:00:00", 10, "2025-01-01 10:00:00.100"), (path, "2025-03-08 06:00:00", 10, "2025-01-01 10:00:00.900")]
    listings = spark.createDataFrame(rows, "path string, l string, size_bytes long, m string").selectExpr(
        "path", "cast(l as timestamp) listed_at", "size_bytes", "cast(m as timestamp) modified_at")
    assert [(r.company_code, r.change, r.n_changed_files) for r in changed_company_years(listings).collect()] == [("C01", "modified", 1)]


def test_strict_landing_refuses_unparsable_cells(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    with pytest.raises(ingest.UnparsableCells, match="upload_b.xlsx"):
        ingest.write_landing(raw, f"{scratch}/t", f"{scratch}/q", strict=True)
    clean = raw.where(~F.col("source_file").endswith("upload_b.xlsx"))
    assert ingest.write_landing(clean, f"{scratch}/t2", f"{scratch}/q2", strict=True).count() == 3


def test_stream_restart_and_redelivery_land_each_file_once(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    paths = LandingPaths(f"{scratch}/in", f"{scratch}/t", f"{scratch}/q", f"{scratch}/a", f"{scratch}/c")

    def deliver(path_filter, folder):
        raw.where(path_filter).write.mode("append").parquet(f"{paths.incoming}/{folder}")

    deliver(F.col("source_file").endswith("upload_a.xlsx"), "a")
    run_landing_until_idle(spark, paths)
    deliver(~F.col("source_file").endswith("upload_a.xlsx"), "bc")
    run_landing_until_idle(spark, paths)  # restart from the checkpoint
    run_landing_until_idle(spark, paths)  # nothing new: nothing landed twice
    landed = ingest.read_landed(spark, paths.table).select("source_file", "source_row", "account", "amount").collect()
    batch = ingest.landed_rows(raw).select("source_file", "source_row", "account", "amount").collect()
    assert sorted(landed) == sorted(batch)
    audit = spark.read.parquet(paths.audit)
    assert audit.agg(F.sum("rows_read")).first()[0] == len(_raw_rows())


def test_stream_lands_old_and_repeated_uploads_once(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA)
    paths = LandingPaths(f"{scratch}/in", f"{scratch}/t", f"{scratch}/q", f"{scratch}/a", f"{scratch}/c")
    upload = lambda name: raw.where(F.col("source_file").endswith(name)).coalesce(1).write.mode("append").parquet(f"{paths.incoming}/{name}")
    upload("upload_c.xlsx")
    run_landing_until_idle(spark, paths)
    for name in ("upload_a.xlsx", "upload_a.xlsx", "upload_b.xlsx", "upload_c.xlsx"):  # a twice in one batch, c in a later one
        upload(name)
    for part in Path(paths.incoming, "upload_b.xlsx").glob("part-*"):
        os.utime(part, (0, 0))  # dated decades before the others
    run_landing_until_idle(spark, paths)
    rows = ingest.read_landed(spark, paths.table).orderBy("line_seq").collect()
    assert [(r.source_file[-6:], r.source_row) for r in rows] == [("c.xlsx", 2), ("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2)]
    assert [r.line_seq for r in rows] == [1, 2, 3, 4]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_refresh_replaces_only_changed_partitions(spark, scratch, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    golden = golden_tables(spark)
    store = f"{scratch}/tb"
    write_trial_balance_store(golden, store)
    # a stale partition of another company-year must survive untouched
    stale = balances.trial_balance(golden).withColumn("company_code", F.lit("C99")).withColumn("report_year", F.lit(2020))
    stale_rows = stale.count()
    stale.select(*spark.read.parquet(store).columns).write.mode("append").partitionBy("company_code", "report_year").parquet(store)
    changed = spark.createDataFrame([("C01", 2024), ("C05", 2021)], "company_code string, report_year int")
    try:
        out = refresh_trial_balance(golden, store, changed)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    expected = balances.trial_balance(golden).select(*out.columns)
    assert sorted(out.collect()) == sorted(expected.collect())
    stored = read_store(spark, store)
    assert stored.where("company_code = 'C99'").count() == stale_rows
    assert stored.where("company_code = 'C05'").count() == 0


def test_refresh_empties_a_company_year_without_lines(spark, scratch):
    golden = golden_tables(spark)
    store = f"{scratch}/tb"
    write_trial_balance_store(golden, store)
    emptied = golden.journal_lines.where("false")
    without_lines = LedgerTables.from_frames(
        spark, journal_lines=emptied, opening_balances=golden.opening_balances, account_chart=golden.account_chart
    )
    changed = spark.createDataFrame([("C01", 2024)], "company_code string, report_year int")
    assert refresh_trial_balance(without_lines, store, changed).count() == 0
    assert read_store(spark, store).count() == 0


def test_export_reads_back_the_reports(spark, scratch):
    golden = golden_tables(spark)
    manifest = export_reports(golden, f"{scratch}/export", reports=["trial_balance", "general_ledger", "vendor_balance"])
    rows = {(r.report, r.company_code, r.report_year): r.row_count for r in manifest.collect()}
    tb = balances.trial_balance(golden)
    assert rows[("trial_balance", "C01", 2024)] == tb.count()
    assert ("vendor_balance", "C01", 2024) not in rows  # no vendor rows: marked empty, not listed
    back = spark.read.parquet(f"{scratch}/export/trial_balance").select(*tb.columns)
    assert sorted(back.collect()) == sorted(tb.collect())
    empties = spark.read.parquet(f"{scratch}/export/manifest").where("status = 'empty'").collect()
    assert [(r.report, r.row_count) for r in empties] == [("vendor_balance", 0)]


def test_audit_lists_unreadable_missing_and_mistyped(spark):
    raw = spark.createDataFrame(_raw_rows(), RAW_SCHEMA).withColumn(
        "reference", F.lit(None).cast("string")  # no upload has a Reference column here
    )
    listed_at = "2025-03-08 06:00:00"
    paths = [r[1] for r in _raw_rows()] + ["NEW_EXTRACTS/C01/2024/corrupt_x.xlsx"]  # made-up corrupt upload
    listings = spark.createDataFrame(
        [(p, listed_at, 10, listed_at) for p in sorted(set(paths))], "path string, listed_at string, size_bytes long, modified_at string"
    ).selectExpr("path", "cast(listed_at as timestamp) listed_at", "size_bytes", "cast(modified_at as timestamp) modified_at")
    rows = {(r.source_file.split("/")[-1], r.issue, r.column): r.bad_cells for r in ingest.ingest_audit(raw, listings).collect()}
    assert rows[("corrupt_x.xlsx", "unreadable", None)] is None
    assert ("upload_a.xlsx", "missing_column", "reference") in rows
    assert rows[("upload_b.xlsx", "mistyped", "posting_date")] == 1
    assert rows[("upload_b.xlsx", "mistyped", "amount")] == 1
    assert not any(k[0] == "upload_a.xlsx" and k[1] == "mistyped" for k in rows)


def test_files_of_an_export_follow_its_size(spark, scratch):
    lines = spark.range(0, 4000, 1, 8).selectExpr("concat('C', id % 3) company_code", "cast(2020 + id % 2 as int) report_year", "id")
    by_company_year(lines).write.partitionBy("company_code", "report_year").parquet(f"{scratch}/small")
    assert len(list(Path(scratch, "small").rglob("*.parquet"))) == 6  # eight tasks, but one file for each company and year
    advised = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(advised, "4k")
    try:
        by_company_year(lines).write.partitionBy("company_code", "report_year").parquet(f"{scratch}/large")
    finally:
        spark.conf.unset(advised)
    assert len(list(Path(scratch, "large").rglob("*.parquet"))) > 6
