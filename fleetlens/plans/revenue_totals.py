"""Revenue totals that are kept up to date as agreement exports arrive.

A store holds two tables per batch: what each agreement's latest version adds to the
totals, and by how much the batch changed them. A newer version adds its own amounts and
takes back those of the version it replaces, so earlier exports are never read again.
Amounts are exact decimals: every split and order of the exports ends in the same totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start
from fleetlens.functions.money import MONEY
from fleetlens.operators.pricing import add_prices
from fleetlens.operators.versions import latest_versions
from fleetlens.plans.sql_fragments import RENTAL_FACTS_CTE
from fleetlens.session import storage_root
from fleetlens.sources.scratch import materialize
from fleetlens.sources.storage import committed, mark_committed
from fleetlens.sources.tables import Tables

GROUP = ["month", "region_name", "class_code"]
AMOUNTS = ["rentals", "rental_days", "revenue"]


def _stored(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    batches = committed(spark, store)
    return spark.read.parquet(*[f"{store}/batch={b}/{table}" for b in batches]) if batches else None


def _contributions(exports: DataFrame, t: Tables) -> DataFrame:
    """The latest version of each agreement and what it adds to which total; versions that
    are not completed rentals add nothing, but still replace older ones."""
    versions = (latest_versions(exports).select("agreement_id", "updated_at", "exported_at", "vehicle_id", "pickup_branch_id", "pickup_at",
                                                "returned_at", "daily_rate", "discount_rate", "tax_rate", "status")
                .join(t.fleet.select("vehicle_id", "class_code"), "vehicle_id", "left")
                .join(t.rental_branches.select(F.col("branch_id").alias("pickup_branch_id"), "region_name"), "pickup_branch_id", "left"))
    completed = (F.col("status") == "CLOSED") & F.col("returned_at").isNotNull()
    adds = {"month": month_start(F.col("pickup_at")), "region_name": F.col("region_name"), "class_code": F.col("class_code"),
            "rentals": F.lit(1).cast("bigint"), "rental_days": F.col("rental_days").cast("bigint"), "revenue": F.col("net").cast(MONEY)}
    return add_prices(versions).select("agreement_id", "updated_at", "exported_at", *[F.when(completed, c).alias(n) for n, c in adds.items()])


def add_exports(spark: SparkSession, exports: DataFrame, store: str, t: Tables) -> None:
    """Apply a batch of agreement exports to the totals in `store`.

    Only versions newer than the stored ones change anything, so a batch may be applied
    again. Of the store, only agreements in the batch's range of numbers are looked up.
    Region and class are those of `t` when the version arrives. Batches take turns.
    """
    store = store.rstrip("/")
    arrived = materialize(_contributions(exports, t), "contributions")
    held = _stored(spark, store, "versions")
    replaced = None
    if held is not None:
        low, high = arrived.agg(F.min("agreement_id"), F.max("agreement_id")).first()
        held = latest_versions(held.filter(F.col("agreement_id").between(low, high)).join(arrived.select("agreement_id"), "agreement_id", "left_semi"))
        version = lambda side: F.struct(f"{side}.updated_at", f"{side}.exported_at")
        pairs = materialize(arrived.alias("new").join(held.alias("old"), "agreement_id", "left")
                            .filter(F.col("old.updated_at").isNull() | (version("new") > version("old")))
                            .select(F.struct("agreement_id", *[f"new.{c}" for c in arrived.columns[1:]]).alias("new"),
                                    F.struct(*[f"old.{c}" for c in arrived.columns[1:]]).alias("old")), "replaced")
        arrived, replaced = pairs.select("new.*"), pairs.select("old.*")
        if arrived.isEmpty():
            return
    changes = arrived.select(*GROUP, *AMOUNTS)
    if replaced is not None:
        changes = changes.unionByName(replaced.select(*GROUP, *[(-F.col(a)).alias(a) for a in AMOUNTS]))
    batch = uuid.uuid4().hex
    # Sorted files let later batches skip agreements outside their range.
    arrived.repartitionByRange("agreement_id").sortWithinPartitions("agreement_id").write.parquet(f"{store}/batch={batch}/versions")
    _summed(changes.filter("rentals is not null")).write.parquet(f"{store}/batch={batch}/changes")
    mark_committed(spark, store, batch)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(F.sum("rentals").alias("rentals"), F.sum("rental_days").alias("rental_days"),
                                       F.sum("revenue").cast(MONEY).alias("revenue"))


def revenue_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rentals, rental days and revenue per month, region and class in a store that
    holds at least one batch."""
    return _summed(_stored(spark, store.rstrip("/"), "changes")).filter("rentals > 0")


def revenue_incremental(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply the agreement exports year by year, as they were exported, and return the totals."""
    t = Tables(spark, base_dir)
    store = store or f"{storage_root(spark)}/revenue_totals/{uuid.uuid4().hex}"
    first, last = t.agreements.agg(F.year(F.min("exported_at")), F.year(F.max("exported_at"))).first()
    for year in range(first or 0, (last or 0) + 1):
        since, until = (F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
        add_exports(spark, t.agreements.filter((F.col("exported_at") >= since) & (F.col("exported_at") < until)), store, t)
    return revenue_totals(spark, store)


REVENUE_INCREMENTAL_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, region_name, class_code, count(*) AS rentals,
  CAST(sum(rental_days) AS BIGINT) AS rental_days, CAST(sum(net) AS DECIMAL(18,2)) AS revenue
FROM facts GROUP BY ALL"""
