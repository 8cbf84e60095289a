"""Publishing the dashboard datasets as one consistent snapshot.

The source tables are copied into the snapshot first, agreements in their latest
version only, and the rental fact table is computed from the copies and written.
Every other dataset is derived from what the snapshot holds, so all of them describe
exactly the same rentals even if the tables change meanwhile. The
datasets are written into a staging folder that is renamed to its final
snapshot name only when complete. Snapshot names start with their UTC build
time, so the current snapshot is simply the greatest name: a dashboard sees
either the previous snapshot or the new one, never a mixture, and nothing is
ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.versions import latest_versions
from fleetlens.plans import revenue
from fleetlens.plans.fleet import fleet_utilization
from fleetlens.session import storage_root
from fleetlens.sources.storage import list_children, rename_into
from fleetlens.sources.tables import Tables, table_path

# The datasets behind the dashboard, each derived from the shared fact table.
DATASETS = {
    "revenue_by": revenue.revenue_by_of,
    "kpi_summary": revenue.kpi_summary_of,
    "revenue_rollup": revenue.revenue_rollup_of,
    "revenue_matrix": revenue.revenue_matrix_of,
    "revenue_trend": revenue.revenue_trend_of,
    "rank_branches": revenue.rank_branches_of,
    "revenue_cube": revenue.revenue_cube_of,
    "branch_revenue_share": revenue.branch_revenue_share_of,
    "tax_summary": revenue.tax_summary_of,
}


def refresh_dashboard(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Rebuild every dataset into a new snapshot under ``target`` and publish it.

    Returns the manifest: one row per dataset with its row count and path.
    """
    snapshot_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    staging = f"{target.rstrip('/')}/_staging/{snapshot_id}"
    final = f"{target.rstrip('/')}/snapshots/{snapshot_id}"

    live, tables = Tables(spark, base_dir), f"{staging}/tables"
    for name, rows in {"agreements": latest_versions(live.agreements), "fleet": live.fleet,
                       "rental_branches": live.rental_branches,
                       "reservations": live.reservations.select("reservation_id", "channel")}.items():
        rows.write.parquet(table_path(tables, name))

    revenue.facts_of(spark, tables).write.parquet(f"{staging}/rental_facts")
    facts = spark.read.parquet(f"{staging}/rental_facts")
    for name, build in DATASETS.items():
        build(facts).write.parquet(f"{staging}/{name}")
    fleet_utilization(spark, tables).write.parquet(f"{staging}/fleet_utilization")

    if not rename_into(spark, staging, final):
        raise RuntimeError(f"could not publish snapshot {snapshot_id}")

    names = ["rental_facts", *DATASETS, "fleet_utilization"]
    counts = [(name, spark.read.parquet(f"{final}/{name}").count(), f"{final}/{name}")
              for name in names]
    return spark.createDataFrame(
        [(snapshot_id, n, c, p) for n, c, p in counts],
        "snapshot_id string, dataset string, row_count bigint, path string")


def current_dataset(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read one dataset of the currently published snapshot."""
    snapshots = list_children(spark, f"{target.rstrip('/')}/snapshots")
    if not snapshots:
        raise FileNotFoundError(f"no dashboard snapshot published under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/snapshots/{snapshots[-1]}/{name}")


def dashboard_refresh(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild and publish the dashboard datasets; return the snapshot manifest."""
    return refresh_dashboard(spark, base_dir, target or f"{storage_root(spark)}/dashboard")
