"""Populating the whole rental database in one load.

Tables are loaded parents first. A row is rejected if it lacks a required value, breaks a
business rule or refers to a row that was not loaded, so a rejected branch takes its
vehicles, their rentals and the payments for them along. Rejected rows are kept with
their reasons.

A store is a folder of loads, ``<store>/load=<id>/<table>``, each table split by
``quarantined``. A load counts once it is marked as committed, which happens last: a run
that fails on the way leaves nothing that readers see. Loads into one store take turns.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.constraints import ForeignKey, broken_rules, null_columns, orphans
from fleetlens.plans.quality import (AGREEMENT_REQUIRED, AGREEMENT_REQUIRED_WHEN_CLOSED, FOREIGN_KEYS, business_rules)
from fleetlens.session import storage_root
from fleetlens.sources.scratch import materialize
from fleetlens.sources.storage import committed, filesystem, list_children, mark_committed
from fleetlens.sources.tables import Tables

#: Every table after the tables it refers to.
LOAD_ORDER = ("rental_branches", "car_classes", "rate_cards", "fleet", "renters", "reservations",
              "agreements", "payments", "damage_reports", "maintenance")

REFERENCES = [*FOREIGN_KEYS,
              ForeignKey("maintenance", "vehicle_id", "fleet", "vehicle_id"),
              ForeignKey("maintenance", "branch_id", "rental_branches", "branch_id"),
              ForeignKey("maintenance", "report_id", "damage_reports", "report_id")]

_REASONS, _QUARANTINED = "_reasons", "quarantined"
#: A column that stores written by earlier versions hold besides those of the table.
_DIGEST = "_row_digest"


class RentalDatabase:
    """The committed loads of a store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def loads(self) -> list[str]:
        return committed(self.spark, self.path)

    def _read(self, name: str, quarantined: bool, also: tuple[str, ...] = ()) -> DataFrame | None:
        paths = [f"{self.path}/load={load}/{name}" for load in (*self.loads(), *also)]
        parts = [self.spark.read.parquet(p).drop(_DIGEST) for p in paths if _has_rows(self.spark, p, quarantined)]
        return reduce(DataFrame.unionByName, parts).filter(F.col(_QUARANTINED) == quarantined).drop(_QUARANTINED) if parts else None

    def table(self, name: str) -> DataFrame | None:
        """The loaded rows of a table, or None if there are none."""
        rows = self._read(name, False)
        return rows and rows.drop(_REASONS)

    def rejected(self, name: str) -> DataFrame | None:
        """The rejected rows of a table with their `reasons`, or None if there are none."""
        rows = self._read(name, True)
        return rows and rows.withColumnRenamed(_REASONS, "reasons")


def _has_rows(spark: SparkSession, path: str, quarantined: bool) -> bool:
    return f"{_QUARANTINED}={str(quarantined).lower()}" in list_children(spark, path)


def _without(rows: DataFrame, stored: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """The rows that no stored row equals in all the given columns, nulls being equal.
    With `where`, only rows that meet it are left out."""
    stored = stored.select(*(F.col(c).alias(f"_stored_{c}") for c in columns))
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in columns])
    return rows.join(stored, equal if where is None else equal & where, "left_anti")


def _broken_constraints(name: str) -> Column:
    """Names of the required values that a row lacks and of the rules that it breaks."""
    found = [broken_rules(None, [rule for rule in business_rules() if rule.table == name]).cast("array<string>")]
    if name == "agreements":
        missing = null_columns(AGREEMENT_REQUIRED, {c: F.col("status") == "CLOSED" for c in AGREEMENT_REQUIRED_WHEN_CLOSED})
        found.append(F.transform(missing, lambda column: F.concat(F.lit("missing_"), column)))
    return F.concat(*found)


def _judge(rows: DataFrame, given: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Add the reasons for which each row must be rejected, an empty list for none.

    Only the values without a parent are joined with the rows. They are found from the
    different values of each column of the `given` table and written first, so that Spark
    knows how many they are."""
    keys = [key for key in REFERENCES if key.child_table == name]
    reasons = [_broken_constraints(name)]
    if keys:
        lost = materialize(reduce(DataFrame.unionByName, [
            orphans(given, key.child_column, parents[key.parent_table], key.parent_column)
            .select(F.lit(key.name).alias("_key"), F.col("_value").cast("string").alias("_value")) for key in keys]), "orphans")
        for key in keys:
            values = lost.filter(F.col("_key") == key.name).select(F.col("_value").alias(f"_{key.name}"))
            rows = rows.join(values, F.col(key.child_column).cast("string") == F.col(f"_{key.name}"), "left")
            reasons.append(F.when(F.col(f"_{key.name}").isNotNull(), F.array(F.lit(key.name))).otherwise(F.array().cast("array<string>")))
    return rows.withColumn(_REASONS, F.concat(*reasons)).drop(*(f"_{key.name}" for key in keys))


def load_database(spark: SparkSession, tables: dict[str, DataFrame], store_path: str) -> DataFrame:
    """Load the given tables, all or nothing, and count what became of their rows.

    Of rows equal in every column one is kept, and rows that the store already holds are
    not added again, nor are rejected ones if they are still rejected; both count as
    `copies_dropped`. A reference may point at a row of this or an earlier load. Rows that
    were rejected for a missing parent can be sent again once that is loaded. All tables of
    `LOAD_ORDER` must be given; a table may be empty.
    """
    database = RentalDatabase(spark, store_path)
    load = uuid.uuid4().hex
    folder = f"{database.path}/load={load}"
    counts, parents = [], {}
    for name in LOAD_ORDER:
        given = tables[name]
        rows = given.distinct()
        held, refused = (database._read(name, quarantined) for quarantined in (False, True))
        if held is not None:
            rows = _without(rows, held, given.columns)
        judged = _judge(rows, given, name, parents).withColumn(_QUARANTINED, F.size(_REASONS) > 0)
        if refused is not None:
            judged = _without(judged, refused, given.columns, where=F.col(_QUARANTINED))
        judged.write.partitionBy(_QUARANTINED).parquet(f"{folder}/{name}")
        stored = database._read(name, False, also=(load,))
        parents[name] = (given.limit(0) if stored is None else stored)
        added = {False: 0, True: 0}
        if any(_has_rows(spark, f"{folder}/{name}", q) for q in added):
            added |= dict(spark.read.parquet(f"{folder}/{name}").groupBy(F.col(_QUARANTINED).cast("boolean")).count().collect())
        read = given.count()
        counts.append((name, read, added[False], added[True], read - added[False] - added[True]))
    if any(loaded or rejected for _, _, loaded, rejected, _ in counts):
        mark_committed(spark, database.path, load)
    else:
        fs, written = filesystem(spark, folder)
        fs.delete(written, True)
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, copies_dropped bigint")


def load_rental_database(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Load all rental tables into a store, by default a new one, and return the counts per table."""
    store_path = store_path or f"{storage_root(spark)}/rental_database/{uuid.uuid4().hex}"
    return load_database(spark, Tables(spark, base_dir).as_dict(LOAD_ORDER), store_path)


LOAD_RENTAL_DATABASE_SQL = """
WITH b AS (SELECT DISTINCT * FROM rental_branches),
c AS (SELECT DISTINCT * FROM car_classes),
r AS (SELECT DISTINCT * FROM renters),
rc0 AS (SELECT DISTINCT * FROM rate_cards),
rc AS (SELECT * FROM rc0 WHERE (branch_id IS NULL OR branch_id IN (SELECT branch_id FROM b))
  AND (class_code IS NULL OR class_code IN (SELECT class_code FROM c))),
f0 AS (SELECT DISTINCT * FROM fleet),
f AS (SELECT * FROM f0 WHERE (home_branch_id IS NULL OR home_branch_id IN (SELECT branch_id FROM b))
  AND (class_code IS NULL OR class_code IN (SELECT class_code FROM c))),
rs0 AS (SELECT DISTINCT * FROM reservations),
rs AS (SELECT * FROM rs0 WHERE coalesce(return_due_at > pickup_due_at, true) AND coalesce(booked_at <= pickup_due_at, true)
  AND (pickup_branch_id IS NULL OR pickup_branch_id IN (SELECT branch_id FROM b))
  AND (return_branch_id IS NULL OR return_branch_id IN (SELECT branch_id FROM b))
  AND (class_code IS NULL OR class_code IN (SELECT class_code FROM c))
  AND (renter_id IS NULL OR renter_id IN (SELECT renter_id FROM r))),
a0 AS (SELECT DISTINCT * FROM agreements),
a AS (SELECT * FROM a0 WHERE agreement_id IS NOT NULL AND renter_id IS NOT NULL AND vehicle_id IS NOT NULL
  AND pickup_branch_id IS NOT NULL AND pickup_at IS NOT NULL AND due_back_at IS NOT NULL AND daily_rate IS NOT NULL
  AND discount_rate IS NOT NULL AND tax_rate IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
  AND (status <> 'CLOSED' OR (returned_at IS NOT NULL AND return_branch_id IS NOT NULL AND odometer_in_km IS NOT NULL))
  AND coalesce(returned_at > pickup_at, true) AND due_back_at > pickup_at AND coalesce(odometer_in_km >= odometer_out_km, true)
  AND daily_rate > 0 AND discount_rate >= 0 AND discount_rate < 1 AND tax_rate >= 0 AND tax_rate < 1
  AND coalesce(fuel_out_pct BETWEEN 0 AND 100, true) AND coalesce(fuel_in_pct BETWEEN 0 AND 100, true)
  AND pickup_branch_id IN (SELECT branch_id FROM b) AND (return_branch_id IS NULL OR return_branch_id IN (SELECT branch_id FROM b))
  AND renter_id IN (SELECT renter_id FROM r) AND vehicle_id IN (SELECT vehicle_id FROM f)
  AND (reservation_id IS NULL OR reservation_id IN (SELECT reservation_id FROM rs))),
p0 AS (SELECT DISTINCT * FROM payments),
p AS (SELECT * FROM p0 WHERE (renter_id IS NULL OR renter_id IN (SELECT renter_id FROM r))
  AND (reservation_id IS NULL OR reservation_id IN (SELECT reservation_id FROM rs))
  AND (agreement_id IS NULL OR agreement_id IN (SELECT agreement_id FROM a))),
d0 AS (SELECT DISTINCT * FROM damage_reports),
d AS (SELECT * FROM d0 WHERE (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM f))
  AND (agreement_id IS NULL OR agreement_id IN (SELECT agreement_id FROM a))),
m0 AS (SELECT DISTINCT * FROM maintenance),
m AS (SELECT * FROM m0 WHERE (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM f))
  AND (branch_id IS NULL OR branch_id IN (SELECT branch_id FROM b))
  AND (report_id IS NULL OR report_id IN (SELECT report_id FROM d))),
n AS (
  SELECT 'rental_branches' AS t, (SELECT count(*) FROM rental_branches) AS given, (SELECT count(*) FROM b) AS kept, (SELECT count(*) FROM b) AS loaded
  UNION ALL SELECT 'car_classes', (SELECT count(*) FROM car_classes), (SELECT count(*) FROM c), (SELECT count(*) FROM c)
  UNION ALL SELECT 'renters', (SELECT count(*) FROM renters), (SELECT count(*) FROM r), (SELECT count(*) FROM r)
  UNION ALL SELECT 'rate_cards', (SELECT count(*) FROM rate_cards), (SELECT count(*) FROM rc0), (SELECT count(*) FROM rc)
  UNION ALL SELECT 'fleet', (SELECT count(*) FROM fleet), (SELECT count(*) FROM f0), (SELECT count(*) FROM f)
  UNION ALL SELECT 'reservations', (SELECT count(*) FROM reservations), (SELECT count(*) FROM rs0), (SELECT count(*) FROM rs)
  UNION ALL SELECT 'agreements', (SELECT count(*) FROM agreements), (SELECT count(*) FROM a0), (SELECT count(*) FROM a)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM p0), (SELECT count(*) FROM p)
  UNION ALL SELECT 'damage_reports', (SELECT count(*) FROM damage_reports), (SELECT count(*) FROM d0), (SELECT count(*) FROM d)
  UNION ALL SELECT 'maintenance', (SELECT count(*) FROM maintenance), (SELECT count(*) FROM m0), (SELECT count(*) FROM m))
SELECT t AS table_name, given AS rows_read, loaded AS rows_loaded, kept - loaded AS rows_rejected, given - kept AS copies_dropped FROM n"""
