"""Hand-checked cases on small tables built by the test (all rows made up)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from fleetlens.plans import fleet, revenue


def ts(s):
    return dt.datetime.fromisoformat(s)


AGREEMENT_DEFAULTS = dict(
    reservation_id=None, renter_id=10, vehicle_id=1, pickup_branch_id=1001, return_branch_id=1001,
    pickup_at=None, due_back_at=None, returned_at=None, odometer_out_km=100, odometer_in_km=200,
    fuel_out_pct=100, fuel_in_pct=100, daily_rate=D("50.00"), discount_rate=D("0.0000"),
    tax_rate=D("0.0000"), extras=[], status="CLOSED", updated_at=None, exported_at=None)


def agreement(agreement_id, **kw):
    row = dict(AGREEMENT_DEFAULTS, agreement_id=agreement_id, **kw)
    row["due_back_at"] = row["due_back_at"] or row["returned_at"] or row["pickup_at"]
    row["updated_at"] = row["updated_at"] or row["pickup_at"]
    row["exported_at"] = row["exported_at"] or row["updated_at"]
    return row


@pytest.fixture(scope="module")
def tiny(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="tiny-")
    rows = [
        # Vehicle 1: r1 spans a month end, r2 nests in r1, r3 overlaps r1 only, r4 touches r3.
        agreement(1, pickup_at=ts("2024-01-30 00:00"), returned_at=ts("2024-02-09 00:00"),
                  discount_rate=D("0.1000")),
        agreement(2, pickup_at=ts("2024-02-01 00:00"), returned_at=ts("2024-02-03 00:00")),
        agreement(3, pickup_at=ts("2024-02-05 00:00"), returned_at=ts("2024-02-11 00:00")),
        agreement(4, pickup_at=ts("2024-02-11 00:00"), returned_at=ts("2024-02-12 00:00")),
        # Vehicle 2: leap day, 76.285 rounds up to 76.29; an older OPEN version and a copy.
        agreement(5, vehicle_id=2, pickup_at=ts("2024-02-29 00:00"), returned_at=None,
                  status="OPEN", daily_rate=D("80.30"), discount_rate=D("0.0500"),
                  tax_rate=D("0.0800"), due_back_at=ts("2024-03-01 00:00"),
                  updated_at=ts("2024-02-29 00:00")),
        agreement(5, vehicle_id=2, pickup_at=ts("2024-02-29 00:00"),
                  returned_at=ts("2024-03-01 00:00"), daily_rate=D("80.30"),
                  discount_rate=D("0.0500"), tax_rate=D("0.0800"),
                  updated_at=ts("2024-03-01 00:00")),
        agreement(5, vehicle_id=2, pickup_at=ts("2024-02-29 00:00"),
                  returned_at=ts("2024-03-01 00:00"), daily_rate=D("80.30"),
                  discount_rate=D("0.0500"), tax_rate=D("0.0800"),
                  updated_at=ts("2024-03-01 00:00")),
        # Vehicle 3 is never rented; agreement 6 is voided and must be ignored.
        agreement(6, vehicle_id=3, pickup_at=ts("2024-02-10 00:00"),
                  returned_at=ts("2024-02-20 00:00"), status="VOID"),
        # One day and one minute bills two days.
        agreement(7, vehicle_id=4, pickup_at=ts("2024-05-01 10:00"),
                  returned_at=ts("2024-05-02 10:01")),
    ]
    schema = spark.read.parquet(os.path.join(sf_dir, "agreements.parquet")).schema
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema) \
        .write.parquet(f"{folder}/agreements.parquet")
    fleet_schema = spark.read.parquet(os.path.join(sf_dir, "fleet.parquet")).schema
    vehicles = [(1, "ECAR"), (2, "FCAR"), (3, "FCAR"), (4, "ECAR")]
    spark.createDataFrame(
        [(v, f"VIN{v}", f"P-{v}", c, "Make", "Model", 2022, "PETROL", 1001,
          dt.date(2023, 1, 1), None, 0, D("20000.00")) for v, c in vehicles], fleet_schema) \
        .write.parquet(f"{folder}/fleet.parquet")
    for name in ("rental_branches", "reservations", "car_classes", "renters", "rate_cards"):
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_pricing_rounds_half_up_and_bills_started_days(spark, tiny):
    got = {r.agreement_id: r for r in revenue.price_agreements(spark, tiny).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 7}
    assert (got[5].rental_days, got[5].net, got[5].tax, got[5].gross) == (
        1, D("76.29"), D("6.10"), D("82.39"))
    assert (got[1].rental_days, got[1].net) == (10, D("450.00"))
    assert got[7].rental_days == 2


def test_double_bookings_catch_nested_and_long_overlaps(spark, tiny):
    got = {r.agreement_id: r for r in fleet.vehicle_double_bookings(spark, tiny).collect()}
    assert set(got) == {2, 3}
    assert got[2].blocking_agreement_id == 1 and got[3].blocking_agreement_id == 1
    assert got[3].blocking_end == ts("2024-02-09 00:00")


def test_utilization_counts_overlaps_once_and_keeps_idle_vehicles(spark, tiny):
    got = {r.class_code: r for r in fleet.fleet_utilization(
        spark, tiny, start="2024-02-01", end="2024-03-01").collect()}
    assert got["ECAR"].vehicles == 2
    assert got["ECAR"].occupied_hours == pytest.approx(11 * 24)
    assert got["ECAR"].capacity_hours == pytest.approx(2 * 29 * 24)
    assert got["FCAR"].occupied_hours == pytest.approx(24)
    assert got["FCAR"].utilization == pytest.approx(1 / 58)


def test_available_vehicles_respect_touching_periods(spark, tiny):
    free = {r.vehicle_id for r in fleet.available_vehicles(
        spark, tiny, start="2024-02-12 00:00", end="2024-02-29 00:00").collect()}
    assert free == {1, 2, 3, 4}
    free = {r.vehicle_id for r in fleet.available_vehicles(
        spark, tiny, start="2024-02-11 00:00", end="2024-03-01 00:00").collect()}
    assert free == {3, 4}


def test_idle_gaps_use_latest_earlier_end(spark, tiny):
    got = {r.vehicle_id: r for r in fleet.vehicle_idle_gaps(spark, tiny).collect()}
    assert got[1].rentals == 4 and got[1].gaps == 0 and got[1].max_gap_hours is None


def test_peak_concurrency_and_touching_returns(spark, tiny):
    got = {r.pickup_branch_id: r for r in fleet.peak_concurrent_rentals(spark, tiny).collect()}
    assert got[1001].peak == 2
    assert got[1001].peak_at == ts("2024-02-01 00:00")


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_dir):
    from fleetlens.plans import payments
    jobs = [revenue.price_agreements, fleet.peak_concurrent_rentals, payments.payment_failures,
            fleet.late_returns]
    before = [sorted(map(tuple, job(spark, sf_dir).collect()), key=repr) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [sorted(map(tuple, job(spark, sf_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_payment_recovery_rules(spark, sf_dir):
    from decimal import Decimal
    from fleetlens.plans import payments
    schema = spark.read.parquet(os.path.join(sf_dir, "payments.parquet")).schema
    # Made-up payment attempts: (id, agreement, reservation, time, kind, status).
    attempts = [
        (1, None, 7, "2024-03-01 10:00", "PREPAYMENT", "FAILED"),
        (2, 5, 7, "2024-03-01 11:00", "PREPAYMENT", "SUCCEEDED"),   # same reservation: recovers 1
        (3, 9, None, "2024-03-02 10:00", "CAPTURE", "FAILED"),
        (4, 9, None, "2024-03-02 10:00", "CAPTURE", "SUCCEEDED"),   # same instant: not after
        (5, 9, None, "2024-03-03 10:01", "CAPTURE", "SUCCEEDED"),   # over 24 hours later
        (6, 8, None, "2024-03-04 10:00", "CAPTURE", "FAILED"),
        (7, 8, None, "2024-03-05 10:00", "CAPTURE", "SUCCEEDED"),   # exactly 24 hours: recovers 6
        (8, None, None, "2024-03-06 10:00", "DEPOSIT_HOLD", "FAILED"),
    ]
    rows = [(pid, agr, res, 1, ts(t), kind, Decimal("10.00"), "CARD", status, "1234", f"P{pid}")
            for pid, agr, res, t, kind, status in attempts]
    folder = tempfile.mkdtemp(prefix="pay-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/payments.parquet")
    got = {r.month: (r.failed, r.recovered) for r in payments.payment_failures(spark, folder).collect()}
    assert got == {dt.date(2024, 3, 1): (4, 2)}


def test_payment_recovery_of_repeated_and_incomplete_rows(spark):
    from fleetlens.plans import payments
    # Made-up payments: (agreement, reservation, time, kind, method, status).
    march = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    rows = [*[(1, None, march(1), "CAPTURE", "CARD", "FAILED")] * 2, *[(1, 4, march(1, 5), "CAPTURE", "CASH", "SUCCEEDED")] * 2,
            (2, 4, march(1), "CAPTURE", None, "FAILED"), (None, 4, march(1, 1), "CAPTURE", None, "SUCCEEDED"),  # another agreement's reservation
            (None, None, march(2), "CAPTURE", None, "FAILED"), (None, None, march(2, 1), "CAPTURE", None, "SUCCEEDED"),
            (3, None, march(2, 23), None, "CARD", "FAILED"), (3, None, march(3, 1), None, "CARD", "SUCCEEDED"),
            (5, None, None, "CAPTURE", "CARD", "FAILED"), (5, None, march(3), "CAPTURE", "CARD", "SUCCEEDED"),
            (6, None, march(3), "CAPTURE", "CARD", "FAILED"), (6, None, None, "CAPTURE", "CARD", "SUCCEEDED"),
            (6, None, march(3, 2), "REFUND", "CARD", "SUCCEEDED"), (6, None, march(3, 2), "CAPTURE", "CARD", None)]
    folder = tempfile.mkdtemp(prefix="pay-")
    (spark.createDataFrame(rows, "agreement_id bigint, reservation_id bigint, paid_at timestamp_ntz, kind string, method string, status string")
     .write.parquet(f"{folder}/payments.parquet"))
    got = {(r.method, r.month): (r.failed, r.recovered) for r in payments.payment_failures(spark, folder).collect()}
    assert got == {("CARD", dt.date(2024, 3, 1)): (4, 3), (None, dt.date(2024, 3, 1)): (2, 0), ("CARD", None): (1, 0)}


def test_run_query_ignores_the_session_time_zone(spark, sf_dir):
    from fleetlens.plans import sql
    before = sorted(map(tuple, sql.run_query(spark, sf_dir).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = sorted(map(tuple, sql.run_query(spark, sf_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_prior_max_matches_brute_force_with_a_hot_key(spark):
    import random
    from pyspark.sql import functions as F
    from fleetlens.operators.intervals import prior_max
    rng = random.Random(11)
    # Made-up rows: key 0 holds most rows across many buckets; values may be NULL.
    rows = []
    for i in range(3000):
        key = 0 if rng.random() < 0.7 else rng.randint(1, 20)
        rows.append((i, key, rng.randint(0, 400), rng.choice([None] + list(range(1000)))))
    df = spark.createDataFrame(rows, "id int, k int, t int, v int")
    got = {r.id: r.prev for r in prior_max(df, "k", ["t", "id"], F.col("v"), "prev",
                                           F.floor(F.col("t") / 30)).collect()}
    for i, k, t, _ in rows:
        earlier = [v for (j, k2, t2, v) in rows if k2 == k and (t2, j) < (t, i) and v is not None]
        assert got[i] == (max(earlier) if earlier else None), i
