"""Learning jobs, dashboard publishing, SQL runner and fleet drift."""

import tempfile

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetlens.plans import dashboard, fleet, ml, sql
from fleetlens.sources.tables import Tables
from tests.conftest import assert_same_rows, duck_for


def test_no_show_model_ranks_held_out_reservations(spark, sf_dir):
    scored = ml.no_show_model(spark, sf_dir)
    res = Tables(spark, sf_dir).reservations
    labelled = (scored.join(res.select("reservation_id", "status"), "reservation_id")
                .withColumn("label", (F.col("status") == "NO_SHOW").cast("double")))
    expected = res.filter(F.col("status").isin("NO_SHOW", "COMPLETED")
                          & (F.col("pickup_due_at") >= F.lit("2025-07-01").cast("timestamp_ntz")))
    assert scored.count() == expected.count()
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(labelled)
    assert auc >= 0.70, auc


def test_demand_forecast_covers_horizon(spark, sf_dir):
    fc = ml.demand_forecast(spark, sf_dir)
    days = fc.select("day").distinct().count()
    assert days == 28
    pairs = fc.select("pickup_branch_id", "class_code").distinct().count()
    assert fc.count() == pairs * 28
    assert fc.filter(F.col("forecast_reservations") < 0).count() == 0


def test_dashboard_snapshot_is_consistent(spark, sf_dir):
    target = tempfile.mkdtemp(prefix="dash-")
    manifest = {r.dataset: r.row_count for r in dashboard.refresh_dashboard(spark, sf_dir, target).collect()}
    assert set(manifest) >= {"rental_facts", "revenue_by", "kpi_summary", "fleet_utilization"}
    kpi = dashboard.current_dataset(spark, target, "kpi_summary").first()
    by = dashboard.current_dataset(spark, target, "revenue_by")
    assert kpi.rentals == manifest["rental_facts"]
    assert by.agg(F.sum("revenue")).first()[0] == kpi.revenue


def test_run_query_binds_parameters(spark, sf_dir):
    assert_same_rows(sql.run_query(spark, sf_dir), sql.RUN_QUERY_SQL, sf_dir)


def test_fleet_drift_matches_power_iteration(spark, sf_dir):
    rows = duck_for(sf_dir).execute("""
        WITH l AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY agreement_id
              ORDER BY updated_at DESC, exported_at DESC) AS _rn FROM agreements) WHERE _rn = 1)
        SELECT pickup_branch_id, coalesce(return_branch_id, pickup_branch_id), count(*)
        FROM l WHERE status = 'CLOSED' GROUP BY ALL""").fetchall()
    nodes = sorted({r[0] for r in rows} | {r[1] for r in rows})
    idx = {b: i for i, b in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b, n in rows:
        m[idx[a], idx[b]] += n
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.maximum(out, 1)[:, None], 0.0)
    for i in np.flatnonzero(out == 0):
        p[i, i] = 1.0
    share = np.full(len(nodes), 1 / len(nodes))
    while True:
        nxt = share @ p
        if np.max(np.abs(nxt - share)) < 1e-10:
            share = nxt
            break
        share = nxt
    got = {r.branch_id: r.share for r in fleet.fleet_drift_stationary(spark, sf_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for b in nodes:
        assert abs(got[b] - share[idx[b]]) < 1e-9


def test_approx_top_routes_are_the_heaviest(spark, sf_dir):
    exact = sorted((r.rentals for r in fleet.one_way_flows(spark, sf_dir).collect()), reverse=True)
    top = fleet.approx_top_routes(spark, sf_dir).collect()
    assert len(top) == min(20, len(exact))
    threshold = exact[min(19, len(exact) - 1)]
    assert min(r.rentals for r in top) >= threshold


def test_demand_forecast_matches_reference_sql(spark, sf_dir):
    assert_same_rows(ml.demand_forecast(spark, sf_dir), ml.DEMAND_FORECAST_SQL, sf_dir)
