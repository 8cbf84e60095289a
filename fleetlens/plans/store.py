"""Writing agreements: validated appends and the current-state table.

``populate_agreements`` checks a batch against itself, the rows already stored
and the parent tables, and appends it only when every constraint passes.
``merge_current`` folds export rows into a table holding the latest version of
each agreement; the merge keeps, per agreement, the greatest
(updated_at, exported_at), so merging the same rows again, or in any split and
order, yields the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.constraints import orphans
from fleetlens.operators.versions import latest_versions
from fleetlens.session import storage_root
from fleetlens.sources.storage import (commit_version, filesystem, has_children,
                                      rename_into)
from fleetlens.sources.tables import Tables

POPULATE_REQUIRED = ["agreement_id", "renter_id", "vehicle_id", "pickup_branch_id", "pickup_at",
                     "daily_rate", "status", "updated_at"]
POPULATE_KEY = ["agreement_id", "updated_at"]


def agreement_batch_report(batch: DataFrame, stored: DataFrame | None, fleet: DataFrame,
                           renters: DataFrame, branches: DataFrame) -> DataFrame:
    """(constraint_name, kind, violating_rows) for a batch, passes included."""
    counts = batch.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in POPULATE_REQUIRED],
        F.count_if(~(F.col("returned_at") > F.col("pickup_at"))).alias("return_after_pickup"))
    keys = batch.select(*POPULATE_KEY).withColumn("_mine", F.lit(1))
    if stored is not None:
        keys = keys.unionByName(stored.select(*POPULATE_KEY).withColumn("_mine", F.lit(0)))
    repeated = (keys.groupBy(*POPULATE_KEY)
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("_mine").alias("_batch_rows"))
                .filter(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_batch_rows"), F.lit(0)).alias("unique_agreements")))
    fks = [("vehicle_id", fleet, "vehicle_id"), ("renter_id", renters, "renter_id"),
           ("pickup_branch_id", branches, "branch_id"), ("return_branch_id", branches, "branch_id")]
    rows = [("not_null_" + c, "NOT_NULL") for c in POPULATE_REQUIRED]
    parts = [counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.lit(k).alias("kind"),
                 F.col(n).cast("bigint").alias("violating_rows")) for n, k in rows]))),
        counts.select(F.lit("return_after_pickup").alias("constraint_name"),
                      F.lit("CHECK").alias("kind"),
                      F.col("return_after_pickup").cast("bigint").alias("violating_rows")),
        repeated.select(F.lit("unique_agreements").alias("constraint_name"),
                        F.lit("UNIQUE").alias("kind"),
                        F.col("unique_agreements").cast("bigint").alias("violating_rows"))]
    for column, parent, parent_column in fks:
        total = orphans(batch, column, parent, parent_column).agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violating_rows"))
        parts.append(total.select(F.lit(f"fk_agreements_{column}").alias("constraint_name"),
                                  F.lit("FOREIGN_KEY").alias("kind"), "violating_rows"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def append_if_valid(spark: SparkSession, batch: DataFrame, store_path: str, parents: Tables) -> DataFrame:
    """Validate ``batch`` and append it to the store only if nothing is violated.

    The batch is first written to a staging folder and the checks run on that
    written copy, so the rows published are exactly the rows validated. The
    report (one row per constraint) is computed before anything is published;
    a passing batch becomes one new folder of the store by rename, a failing
    one is removed from staging, so the store never changes on a failed load.
    """
    store_path = store_path.rstrip("/")
    stored = None
    if has_children(spark, store_path, "batch="):
        stored = spark.read.parquet(store_path).drop("batch")
    load_id = uuid.uuid4().hex
    stage = f"{store_path}/_staging/{load_id}"
    batch.write.parquet(stage)
    staged = spark.read.parquet(stage)
    report_rows = agreement_batch_report(staged, stored, parents.fleet, parents.renters,
                                         parents.rental_branches).collect()
    report = spark.createDataFrame(report_rows, "constraint_name string, kind string, violating_rows bigint")
    if all(r.violating_rows == 0 for r in report_rows):
        if not rename_into(spark, stage, f"{store_path}/batch={load_id}"):
            raise RuntimeError(f"could not publish batch {load_id}")
    else:
        fs, staged_path = filesystem(spark, stage)
        fs.delete(staged_path, True)
    return report


def populate_agreements(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Append the agreements table as one batch to an (initially empty) store if it
    passes every constraint; return the constraint report."""
    t = Tables(spark, base_dir)
    store_path = store_path or f"{storage_root(spark)}/agreement_store/{uuid.uuid4().hex}"
    return append_if_valid(spark, t.agreements, store_path, t)


def merge_current(spark: SparkSession, table_path: str, rows: DataFrame,
                  batch: str | None = None) -> None:
    """Add export rows to the current-state table as one batch of changes.

    Only the batch's own latest rows are written; ``read_current`` finds the latest
    version over all batches. Writers never touch each other's batches, so any
    number of them may run at once. ``batch`` names a batch that may be replayed,
    such as one of a stream: a name that is already there is not added again.
    """
    stage = f"{table_path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    target = f"{table_path.rstrip('/')}/batch={batch or uuid.uuid4().hex}"
    latest_versions(rows).write.parquet(stage)
    if not rename_into(spark, stage, target) and batch is None:
        raise RuntimeError(f"could not publish {stage} as {target}")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest version of every agreement over all batches of the table."""
    return latest_versions(spark.read.parquet(table_path).drop("batch"))


def compact_current(spark: SparkSession, table_path: str, target_path: str) -> None:
    """Write the table's current state to a new table as a single batch."""
    merge_current(spark, target_path, read_current(spark, table_path))


def upsert_current_agreements(spark: SparkSession, base_dir: str,
                              table_path: str | None = None) -> DataFrame:
    """Merge the agreement export into a fresh current-state table and return it."""
    rows = Tables(spark, base_dir).agreements
    table_path = table_path or f"{storage_root(spark)}/current_agreements/{uuid.uuid4().hex}"
    merge_current(spark, table_path, rows)
    return read_current(spark, table_path)


UPSERT_CURRENT_AGREEMENTS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY agreement_id
      ORDER BY updated_at DESC NULLS LAST, exported_at DESC NULLS LAST) AS _rn
  FROM agreements) WHERE _rn = 1"""

POPULATE_AGREEMENTS_SQL = """
WITH k AS (SELECT agreement_id, updated_at, count(*) AS n FROM agreements GROUP BY ALL HAVING count(*) > 1)
SELECT 'not_null_agreement_id' AS constraint_name, 'NOT_NULL' AS kind, count(*) FILTER (WHERE agreement_id IS NULL) AS violating_rows FROM agreements
UNION ALL SELECT 'not_null_renter_id', 'NOT_NULL', count(*) FILTER (WHERE renter_id IS NULL) FROM agreements
UNION ALL SELECT 'not_null_vehicle_id', 'NOT_NULL', count(*) FILTER (WHERE vehicle_id IS NULL) FROM agreements
UNION ALL SELECT 'not_null_pickup_branch_id', 'NOT_NULL', count(*) FILTER (WHERE pickup_branch_id IS NULL) FROM agreements
UNION ALL SELECT 'not_null_pickup_at', 'NOT_NULL', count(*) FILTER (WHERE pickup_at IS NULL) FROM agreements
UNION ALL SELECT 'not_null_daily_rate', 'NOT_NULL', count(*) FILTER (WHERE daily_rate IS NULL) FROM agreements
UNION ALL SELECT 'not_null_status', 'NOT_NULL', count(*) FILTER (WHERE status IS NULL) FROM agreements
UNION ALL SELECT 'not_null_updated_at', 'NOT_NULL', count(*) FILTER (WHERE updated_at IS NULL) FROM agreements
UNION ALL SELECT 'return_after_pickup', 'CHECK', count(*) FILTER (WHERE NOT (returned_at > pickup_at)) FROM agreements
UNION ALL SELECT 'unique_agreements', 'UNIQUE', CAST(coalesce(sum(n), 0) AS BIGINT) FROM k
UNION ALL SELECT 'fk_agreements_vehicle_id', 'FOREIGN_KEY', count(*) FROM agreements a
  WHERE a.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet f WHERE f.vehicle_id = a.vehicle_id)
UNION ALL SELECT 'fk_agreements_renter_id', 'FOREIGN_KEY', count(*) FROM agreements a
  WHERE a.renter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM renters r WHERE r.renter_id = a.renter_id)
UNION ALL SELECT 'fk_agreements_pickup_branch_id', 'FOREIGN_KEY', count(*) FROM agreements a
  WHERE a.pickup_branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental_branches b WHERE b.branch_id = a.pickup_branch_id)
UNION ALL SELECT 'fk_agreements_return_branch_id', 'FOREIGN_KEY', count(*) FROM agreements a
  WHERE a.return_branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rental_branches b WHERE b.branch_id = a.return_branch_id)"""
