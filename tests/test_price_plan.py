"""Recommended rates, against trying many rates, and their inputs against plain SQL."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import price_plan
from fleetlens.plans.ml import DEMAND_FORECAST_SQL
from tests.conftest import duck_for

EXPECTED_DEMAND_SQL = f"""
WITH f AS ({DEMAND_FORECAST_SQL}),
c AS (SELECT pickup_branch_id AS b, class_code AS c, CAST(pickup_due_at AS DATE) AS d, count(*) AS n
      FROM reservations WHERE status = 'CONFIRMED' GROUP BY ALL),
l AS (SELECT class_code AS c, k, avg(CAST(date_diff('day', CAST(pickup_due_at AS DATE), CAST(return_due_at AS DATE)) >= k OR k = 0 AS INTEGER)) AS share
      FROM reservations, range(28) AS r(k) WHERE status = 'COMPLETED' GROUP BY ALL)
SELECT f.pickup_branch_id, f.class_code, CAST(f.day + CAST(l.k AS INTEGER) AS DATE) AS needed_on,
  sum(greatest(f.forecast_reservations - coalesce(c.n, 0), 0) * l.share) AS wanted
FROM f LEFT JOIN c ON c.b = f.pickup_branch_id AND c.c = f.class_code AND c.d = f.day JOIN l ON l.c = f.class_code
WHERE f.day + CAST(l.k AS INTEGER) < DATE '2026-01-29' GROUP BY ALL"""


def test_no_other_rate_earns_more(spark):
    rng = random.Random(2)
    rows = [(rng.uniform(0.1, 20), rng.choice([0.0, rng.uniform(0, 15)]), rng.uniform(0.5, 1.5), -rng.uniform(0.05, 1)) for _ in range(200)]
    frame = spark.createDataFrame(rows, "wanted double, free double, level double, slope double")
    for r in frame.withColumn("best", price_plan.best_ratio(*map(F.col, frame.columns))).collect():
        earned = lambda x: x * min(r.free, r.wanted * (r.level + r.slope * x))
        assert 0.8 <= r.best <= 1.25
        assert all(earned(r.best) >= earned(0.8 + i / 1000) - 1e-9 for i in range(451))
    odd = spark.createDataFrame([(0.0, 1.0, 1.0, -1.0), (5.0, 1.0, 0.8, None), (1.0, 5.0, 0.8, None), (5.0, 1.0, 0.8, 0.1)], frame.schema)
    assert [r[0] for r in odd.select(price_plan.best_ratio(*map(F.col, frame.columns))).collect()] == [1.0, 1.25, 1.0, 1.25]


def test_plan_uses_expected_demand(spark, sf_dir):
    con = duck_for(sf_dir)
    expected = {row[:3]: row[3] for row in con.execute(EXPECTED_DEMAND_SQL).fetchall()}
    rows = price_plan.daily_price_plan(spark, sf_dir).collect()
    assert rows and len({(r.branch_id, r.class_code, r.day) for r in rows}) == len(rows)
    vehicles = dict(((b, c), n) for b, c, n in con.execute(
        "SELECT home_branch_id, class_code, count(*) FROM fleet WHERE out_of_fleet_on IS NULL GROUP BY ALL").fetchall())
    for r in rows:
        assert r.wanted == pytest.approx(expected.get((r.branch_id, r.class_code, r.day), 0))
        assert 0 <= r.rented <= r.free <= vehicles.get((r.branch_id, r.class_code), 0)
        assert 0.79 * float(r.card_rate) <= r.recommended_rate <= 1.26 * float(r.card_rate)
