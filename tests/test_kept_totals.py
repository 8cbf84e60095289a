"""Totals and summaries that are stored and merged instead of being computed anew."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import renter_counts, revenue, revenue_totals
from fleetlens.sources.tables import Tables
from tests.conftest import assert_same_rows, duck_for


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_totals_match_sql(spark, sf_dir, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same_rows(revenue_totals.revenue_incremental(spark, base), revenue_totals.REVENUE_INCREMENTAL_SQL, base)


def test_any_split_of_the_exports_gives_the_same_totals(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    exports = t.agreements
    for seed, order in ((1, (2, 0, 1, 0)), (2, (1, 1, 2, 0))):
        parts, store = exports.randomSplit([1.0, 1.0, 1.0], seed), str(tmp_path / str(seed))
        for i in order:
            revenue_totals.add_exports(spark, parts[i], store, t)
        totals = revenue_totals.revenue_totals(spark, store)
        assert_same_rows(totals, revenue_totals.REVENUE_INCREMENTAL_SQL, odd_dir)
        before = os.listdir(store)
        revenue_totals.add_exports(spark, exports, store, t)
        assert os.listdir(store) == before
    by_class = totals.groupBy("region_name", "class_code").agg(F.sum("rentals"), F.sum("rental_days"), F.sum("revenue").cast("decimal(18,2)"))
    assert _rows(by_class) == _rows(revenue.revenue_by(spark, odd_dir))


def test_a_void_version_takes_its_rental_back(spark, odd_dir, tmp_path):
    t, store = Tables(spark, odd_dir), str(tmp_path)
    revenue_totals.add_exports(spark, t.agreements, store, t)
    void = t.agreements.withColumn("status", F.lit("VOID")).withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 9 YEARS"))
    revenue_totals.add_exports(spark, void, store, t)
    revenue_totals.add_exports(spark, t.agreements, store, t)
    assert revenue_totals.revenue_totals(spark, store).count() == 0


PERIODS = [("2022-01-01", "2025-12-31"), ("2023-01-31", "2023-03-01"), ("2024-02-01", "2024-02-29"), ("2024-05-06", "2024-05-06"), ("1990-01-01", "1990-12-31")]


def test_renters_of_any_period(spark, sf_dir, tmp_path):
    base = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    path = str(tmp_path / "summaries")
    renter_counts.write_renter_summaries(Tables(spark, base).reservations, path)
    found = {tuple(map(str, r[:3])): (r.reservations, r.renters) for r in renter_counts.renters_in_periods(spark, path, PERIODS).collect()}
    for first, last in PERIODS:
        exact = duck_for(base).execute(f"""SELECT pickup_branch_id, count(*), count(DISTINCT renter_id) FROM reservations
            WHERE CAST(pickup_due_at AS DATE) BETWEEN '{first}' AND '{last}' GROUP BY GROUPING SETS ((pickup_branch_id), ())""").fetchall()
        for branch, reservations, renters in exact:
            rows, estimate = found.pop((first, last, str(branch)))
            assert rows == reservations and abs(estimate - renters) <= (2 if renters < 40 else 0.05 * renters)
    assert not found
