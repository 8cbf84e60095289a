"""Legacy sheet conforming, loading and matching."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from fleetlens.plans import revenue, sheets
from fleetlens.sources.sheets import CONFORMED_COLUMNS, conform_rows
from tests.conftest import assert_same_rows

RAW_SCHEMA = ("source_file string, sheet_name string, row_no int, booking_ref string, "
              "renter_email string, plate string, pickup_branch string, return_branch string, "
              "pickup_date string, return_date string, daily_rate string, discount string, "
              "status string, notes string")


def test_conform_rows_handles_every_format(spark):
    # Made-up sheet rows for the test, including broken cells.
    rows = [
        ("f.xlsx", "S", 1, " Booking Ref ", "Email", "Plate", "Pickup", "Return", "Pickup Date",
         "Return Date", "Rate", "Discount", "Status", None),
        ("f.xlsx", "S", 2, "BK-1", " A@X.EXAMPLE ", "ab-123-cd", "AAA1", None, "2022-01-15",
         "17/01/2022", "€ 1,029.50", "15 %", " no-show", None),
        ("f.xlsx", "S", 3, "BK-2", "b@x.example", "XY", "AAA1", "", "04.01.2022 09:45", "44587",
         "67.835", "0.05", "No show", "n"),
        ("f.xlsx", "S", 4, "  ", None, None, None, None, "31/02/2023", "TBD", "n/a", "abc",
         "completed ", None),
        ("f.xlsx", "S", 5, "BK-3", "c@x.example", "P", "B", None, "  ", "25569", "", "", "", None),
    ]
    got = {r.row_no: r for r in conform_rows(spark.createDataFrame(rows, RAW_SCHEMA))
           .select(*CONFORMED_COLUMNS).collect()}
    header = got[1]
    assert header.booking_ref == "Booking Ref" and header.pickup_date is None
    assert header.status is None and header.errors == []
    r2 = got[2]
    assert r2.renter_email == "A@X.EXAMPLE" and r2.pickup_date == dt.date(2022, 1, 15)
    assert r2.return_date == dt.date(2022, 1, 17) and r2.daily_rate == Decimal("1029.50")
    assert r2.discount_rate == Decimal("0.1500") and r2.status == "NO_SHOW" and r2.errors == []
    r3 = got[3]
    assert r3.pickup_date == dt.date(2022, 1, 4) and r3.return_date == dt.date(2022, 1, 26)
    assert r3.daily_rate == Decimal("67.84") and r3.status == "NO_SHOW"
    r4 = got[4]
    assert r4.booking_ref is None and r4.pickup_date is None and r4.return_date is None
    assert r4.errors == ["pickup_date", "return_date", "daily_rate", "discount"]
    assert r4.status == "COMPLETED"
    r5 = got[5]
    assert r5.pickup_date is None and r5.return_date == dt.date(1970, 1, 1)
    assert r5.daily_rate is None and r5.discount_rate == Decimal("0") and r5.errors == []
    assert r5.status is None


def test_conform_keeps_every_row(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "sheet_rows.parquet"))
    assert sheets.conform_sheet_rows(spark, odd_dir).count() == raw.count()


def test_quarantine_load_partitions_rows_and_reruns_idempotently(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="sheet-load-")
    books, quarantine = f"{scratch}/bookings", f"{scratch}/quarantine"
    first = {r.source_file: r for r in sheets.quarantine_sheet_rows(
        spark, odd_dir, books, quarantine).collect()}
    for r in first.values():
        assert r.rows_read == r.rows_loaded + r.rows_rejected + r.copies_dropped
    loaded = spark.read.parquet(books).count()
    rejected = spark.read.parquet(quarantine).count()
    assert loaded == sum(r.rows_loaded for r in first.values())
    assert rejected == sum(r.rows_rejected for r in first.values())
    assert any(r.copies_dropped for r in first.values())
    sheets.quarantine_sheet_rows(spark, odd_dir, books, quarantine).collect()
    assert spark.read.parquet(books).count() == loaded
    assert spark.read.parquet(quarantine).count() == rejected
    raw = spark.read.parquet(os.path.join(odd_dir, "sheet_rows.parquet")).count()
    assert sum(r.rows_read for r in first.values()) == raw


def test_sheet_vs_system_match_reasons(spark, sf_dir):
    got = sheets.sheet_vs_system_match(spark, sf_dir)
    reasons = {r.reason for r in got.select("reason").distinct().collect()}
    assert reasons <= {"NO_RENTER", "NO_VEHICLE", "NO_AGREEMENT"}
    assert got.count() == got.select("source_file", "row_no").distinct().count()


def test_rate_card_asof_matches_reference_sql(spark, sf_dir, odd_dir):
    assert_same_rows(revenue.rate_card_asof(spark, sf_dir), revenue.RATE_CARD_ASOF_SQL, sf_dir)
    assert_same_rows(revenue.rate_card_asof(spark, odd_dir), revenue.RATE_CARD_ASOF_SQL, odd_dir)


def test_rate_card_gaps_match_reference_sql(spark, sf_dir, odd_dir):
    assert_same_rows(revenue.rate_card_gaps(spark, sf_dir), revenue.RATE_CARD_GAPS_SQL, sf_dir)
    assert_same_rows(revenue.rate_card_gaps(spark, odd_dir), revenue.RATE_CARD_GAPS_SQL, odd_dir)


def test_conform_matches_reference_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(sheets.conform_sheet_rows(spark, folder), sheets.CONFORM_SHEET_ROWS_SQL,
                         folder)


def test_sheet_matching_matches_reference_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(sheets.sheet_vs_system_match(spark, folder),
                         sheets.SHEET_VS_SYSTEM_MATCH_SQL, folder)


def test_quarantine_report_matches_reference_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        scratch = tempfile.mkdtemp(prefix="sheet-sql-")
        report = sheets.quarantine_sheet_rows(spark, folder, f"{scratch}/b", f"{scratch}/q")
        assert_same_rows(report, sheets.QUARANTINE_SHEET_ROWS_SQL, folder)


def test_a_grown_workbook_adds_only_its_new_rows(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="sheet-grown-")
    rows = spark.read.parquet(os.path.join(odd_dir, "sheet_rows.parquet"))
    for name, part in (("before", rows.filter("row_no % 2 = 0")), ("after", rows)):
        part.write.parquet(f"{scratch}/{name}/sheet_rows.parquet")
        spark.read.parquet(os.path.join(odd_dir, "rental_branches.parquet")).write.parquet(f"{scratch}/{name}/rental_branches.parquet")
        report = sheets.quarantine_sheet_rows(spark, f"{scratch}/{name}", f"{scratch}/b", f"{scratch}/q").collect()
        for path, column in (("b", "rows_loaded"), ("q", "rows_rejected")):
            stored = spark.read.parquet(f"{scratch}/{path}")
            assert stored.count() == stored.select("row_key").distinct().count() == sum(r[column] for r in report)
