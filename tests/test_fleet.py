"""Fleet jobs against their reference SQL, on the regular and the odd tables."""

import datetime

import pytest

from fleetlens.plans import fleet
from tests.conftest import assert_same_rows

CASES = [
    (fleet.vehicle_double_bookings, fleet.VEHICLE_DOUBLE_BOOKINGS_SQL),
    (fleet.vehicle_idle_gaps, fleet.VEHICLE_IDLE_GAPS_SQL),
    (fleet.odometer_continuity, fleet.ODOMETER_CONTINUITY_SQL),
    (fleet.fleet_utilization, fleet.FLEET_UTILIZATION_SQL),
    (fleet.available_vehicles, fleet.AVAILABLE_VEHICLES_SQL),
    (fleet.branch_daily_on_rent, fleet.BRANCH_DAILY_ON_RENT_SQL),
    (fleet.peak_concurrent_rentals, fleet.PEAK_CONCURRENT_RENTALS_SQL),
    (fleet.branch_net_flow, fleet.BRANCH_NET_FLOW_SQL),
    (fleet.one_way_flows, fleet.ONE_WAY_FLOWS_SQL),
    (fleet.mileage_by_class, fleet.MILEAGE_BY_CLASS_SQL),
    (fleet.fleet_age_profile, fleet.FLEET_AGE_PROFILE_SQL),
    (fleet.vehicle_lifecycle, fleet.VEHICLE_LIFECYCLE_SQL),
    (fleet.upgrade_rate, fleet.UPGRADE_RATE_SQL),
    (fleet.late_returns, fleet.LATE_RETURNS_SQL),
    (fleet.overdue_open_agreements, fleet.OVERDUE_OPEN_AGREEMENTS_SQL),
    (fleet.extras_attach_rate, fleet.EXTRAS_ATTACH_RATE_SQL),
    (fleet.young_driver_rentals, fleet.YOUNG_DRIVER_RENTALS_SQL),
    (fleet.branch_capacity_alerts, fleet.BRANCH_CAPACITY_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_top_routes_match_reference_sql(spark, sf_dir):
    assert_same_rows(fleet.approx_top_routes(spark, sf_dir), fleet.APPROX_TOP_ROUTES_SQL, sf_dir)


def test_capacity_alerts_reach_the_last_rental(spark, sf_dir):
    days = [r.day for r in fleet.branch_capacity_alerts(spark, sf_dir).select("day").distinct().collect()]
    assert max(days) > datetime.date(2025, 12, 31)
