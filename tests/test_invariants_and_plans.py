"""Injected faults, cross-query invariants and physical-plan checks."""

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import fleet, payments, quality, revenue
from fleetlens.sources.tables import RENTAL_TABLES


@pytest.fixture(scope="module")
def faulty(spark, sf_dir):
    """A copy of the tables with faults injected by key arithmetic."""
    folder = tempfile.mkdtemp(prefix="faults-")
    for name in RENTAL_TABLES:
        df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        if name == "fleet":
            df = df.filter(F.col("vehicle_id") % 10 != 0)
        if name == "agreements":
            df = df.withColumn("daily_rate", F.when(F.col("agreement_id") % 50 == 0, None)
                               .otherwise(F.col("daily_rate")))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_injected_orphans_and_nulls_are_found(spark, sf_dir, faulty):
    agreements = spark.read.parquet(os.path.join(faulty, "agreements.parquet"))
    orphan_rows = agreements.filter(F.col("vehicle_id") % 10 == 0).count()
    found = quality.check_foreign_keys(spark, faulty).filter(
        F.col("child") == "agreements.vehicle_id").agg(F.sum("row_count")).first()[0]
    assert orphan_rows > 0 and found == orphan_rows
    null_rows = agreements.filter(F.col("agreement_id") % 50 == 0).count()
    flagged = quality.check_not_null(spark, faulty).filter(
        F.array_contains("null_columns", "daily_rate")).count()
    assert null_rows > 0 and flagged == null_rows
    report = {r.constraint_name: r.violating_rows
              for r in quality.constraint_report(spark, faulty).collect()}
    assert report["fk_agreements_vehicle_id"] == orphan_rows
    assert report["not_null_daily_rate"] == null_rows


def test_facts_keep_every_priced_rental_and_subtotals_add_up(spark, sf_dir):
    priced = revenue.price_agreements(spark, sf_dir)
    facts = revenue.rental_facts(spark, sf_dir)
    assert facts.count() == priced.count()
    kpi = revenue.kpi_summary(spark, sf_dir).first()
    rollup = revenue.revenue_rollup(spark, sf_dir)
    total = rollup.filter("level = 3").first()
    assert (total.rentals, total.revenue) == (kpi.rentals, kpi.revenue)
    for level in (0, 1, 2):
        sums = rollup.filter(f"level = {level}").agg(F.sum("revenue"), F.sum("rentals")).first()
        assert (sums[0], sums[1]) == (kpi.revenue, kpi.rentals)
    bands = revenue.duration_bands(spark, sf_dir).agg(F.sum("rentals"), F.sum("revenue")).first()
    assert (bands[0], bands[1]) == (kpi.rentals, kpi.revenue)


def test_utilization_lies_between_zero_and_one(spark, sf_dir):
    for r in fleet.fleet_utilization(spark, sf_dir).collect():
        assert r.utilization is None or 0 <= r.utilization <= 1


def _formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_filters_reach_the_parquet_scan(spark, sf_dir):
    plan = _formatted_plan(fleet.fleet_age_profile(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(in_fleet_on), LessThanOrEqual(in_fleet_on" in plan


def test_flagship_reads_only_the_columns_it_needs(spark, sf_dir):
    plan = _formatted_plan(revenue.revenue_by(spark, sf_dir))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    agreements = [line for line in scans if "agreement_id" in line]
    assert agreements and all("extras" not in line and "odometer" not in line
                              and "reservation_id" not in line for line in agreements)
    assert not any("reservations" in line for line in plan.splitlines() if "Location" in line)


def test_only_payments_related_to_a_failure_are_put_in_order(spark, sf_dir):
    plan = _formatted_plan(payments.payment_failures(spark, sf_dir))
    assert "Join type: LeftSemi" in plan and "Broadcast" not in plan
