"""Workshop survival, bundles of extras and restated revenue, against SQL and brute force."""

import itertools
import os
from collections import Counter

import pytest

from fleetlens.operators.versions import closed_agreements
from fleetlens.plans import bundles, restatements, workshop
from fleetlens.sources.tables import Tables
from tests.conftest import assert_same_rows

CASES = [(workshop.workshop_survival, workshop.WORKSHOP_SURVIVAL_SQL), (restatements.revenue_restatements, restatements.REVENUE_RESTATEMENTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same_rows(job(spark, base), sql, base)


def test_survival_of_a_hand_worked_model(spark, tmp_path):
    # Four vehicles: back after 10 and 20 days, still out after 15 and 30 days.
    visits = [(1, 1, "2025-01-01", "2025-01-02"), (2, 1, "2025-01-12", None), (3, 2, "2025-01-01", "2025-01-02"), (4, 2, "2025-01-22 12:00", None),
              (5, 3, "2025-12-01", "2025-12-17"), (6, 4, "2025-11-01", "2025-12-02"), (6, 4, "2025-11-01", "2025-12-02")]
    spark.createDataFrame(visits, "visit_id long, vehicle_id long, a string, b string").selectExpr(
        "visit_id", "vehicle_id", "cast(a as timestamp_ntz) taken_out_at", "cast(b as timestamp_ntz) completed_at").write.parquet(f"{tmp_path}/maintenance.parquet")
    spark.createDataFrame([(i,) for i in range(1, 5)], "vehicle_id long").selectExpr(
        "vehicle_id", "'Aurex' make", "'Vanta' model", "cast(null as date) out_of_fleet_on").write.parquet(f"{tmp_path}/fleet.parquet")
    rows = workshop.workshop_survival(spark, str(tmp_path)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.visits) for r in rows] == [(10, 4, 1), (20, 2, 1)]
    assert [r.survival for r in rows] == pytest.approx([0.75, 0.375])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundles_equal_brute_force(spark, sf_dir, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    baskets = [sorted({e for e in r.extras or [] if e is not None}) for r in closed_agreements(Tables(spark, base).agreements).select("extras").collect()]
    held = Counter(c for basket in baskets for size in range(1, len(basket) + 1) for c in itertools.combinations(basket, size))
    n, expected = len(baskets), {}
    for items, count in held.items():
        if len(items) > 1 and 1000 * count >= n:
            chance = 1.0
            for item in items:
                chance *= held[item,] / n
            expected["+".join(items)] = (len(items), count, pytest.approx(count / n), pytest.approx(count / n / chance))
    found = {r.bundle: tuple(r)[1:] for r in bundles.extras_bundles(spark, base).collect()}
    assert found == expected and len(found) > 5
