"""How long vehicles stay out of the workshop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import MICROS_PER_DAY, micros_between
from fleetlens.sources.tables import Tables


def workshop_survival(spark: SparkSession, base_dir: str, cut_off: str = "2026-01-01") -> DataFrame:
    """Share of vehicles per model that have not needed the workshop again after so many days.

    A spell starts when a visit is completed and ends with the vehicle's next visit. Spells
    still running at the cut-off, or when the vehicle leaves the fleet, count as at risk for
    as long as they lasted (the product-limit estimate).
    """
    t = Tables(spark, base_dir)
    visits = t.maintenance.select("visit_id", "vehicle_id", "taken_out_at", "completed_at").distinct()
    # A vehicle has few visits, so they fit into one row.
    history = visits.groupBy("vehicle_id").agg(F.collect_list(F.struct("visit_id", "taken_out_at", "completed_at")).alias("visits"))
    spells = history.select("vehicle_id", "visits", F.explode("visits").alias("v")).filter("v.completed_at is not null")
    later = F.filter("visits", lambda other: (other.taken_out_at >= F.col("v.completed_at")) & (other.visit_id != F.col("v.visit_id")))
    spells = spells.select("vehicle_id", F.col("v.completed_at").alias("since"), F.array_min(F.transform(later, lambda other: other.taken_out_at)).alias("next"))
    vehicles = t.fleet.select("vehicle_id", "make", "model", F.least(F.lit(cut_off).cast("timestamp_ntz"), F.col("out_of_fleet_on").cast("timestamp_ntz")).alias("last"))
    lengths = (spells.join(vehicles, "vehicle_id").withColumn("until", F.coalesce("next", "last")).filter("next is not null or since <= last")
               .select("make", "model", F.floor(micros_between("since", "until") / F.lit(MICROS_PER_DAY)).cast("int").alias("days"), F.col("next").isNotNull().alias("ended"))
               .groupBy("make", "model", "days").agg(F.count(F.lit(1)).alias("spells"), F.count_if("ended").alias("visits")))
    by_days = Window.partitionBy("make", "model").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(by_days.rowsBetween(0, Window.unboundedFollowing))).filter("visits > 0")
    return at_risk.select("make", "model", "days", "at_risk", "visits", F.product(1 - F.col("visits") / F.col("at_risk")).over(by_days).alias("survival"))


WORKSHOP_SURVIVAL_SQL = """
WITH m AS (SELECT DISTINCT visit_id, vehicle_id, taken_out_at, completed_at FROM maintenance),
s AS (SELECT a.vehicle_id, a.completed_at AS since, (SELECT min(b.taken_out_at) FROM m b
        WHERE b.vehicle_id = a.vehicle_id AND b.visit_id <> a.visit_id AND b.taken_out_at >= a.completed_at) AS next
      FROM m a WHERE a.completed_at IS NOT NULL),
d AS (SELECT make, model, next IS NOT NULL AS ended, since,
        coalesce(next, least(TIMESTAMP '2026-01-01', coalesce(CAST(out_of_fleet_on AS TIMESTAMP), TIMESTAMP '2026-01-01'))) AS until
      FROM s JOIN fleet USING (vehicle_id)),
l AS (SELECT make, model, ended, CAST(date_diff('microsecond', since, until) // 86400000000 AS INTEGER) AS days FROM d WHERE ended OR until >= since),
r AS (SELECT make, model, days, (SELECT count(*) FROM l x WHERE x.make = l.make AND x.model = l.model AND x.days >= l.days) AS at_risk,
        count(*) FILTER (ended) AS visits FROM l GROUP BY make, model, days HAVING count(*) FILTER (ended) > 0)
SELECT make, model, days, at_risk, visits, product(1 - visits / at_risk) OVER (PARTITION BY make, model ORDER BY days) AS survival FROM r"""
