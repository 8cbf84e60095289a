"""Which car models earn their keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import MICROS_PER_HOUR, micros_between, to_ts
from fleetlens.functions.money import money_sum, ratio
from fleetlens.operators.intervals import prior_max
from fleetlens.operators.pricing import priced_rentals
from fleetlens.operators.versions import current_agreements, rental_end
from fleetlens.sources.tables import Tables


def _covered(periods: DataFrame, name: str) -> DataFrame:
    """Microseconds per vehicle that at least one period covers."""
    scanned = prior_max(periods, "vehicle_id", ["from", "to"], F.col("to"), "_reached")
    added = F.greatest(F.lit(0), micros_between(F.greatest("from", F.coalesce("_reached", "from")), F.col("to")))
    return scanned.groupBy("vehicle_id").agg(F.sum(added).alias(name))


def model_profitability(spark: SparkSession, base_dir: str, start: str = "2022-01-01", end: str = "2026-01-01") -> DataFrame:
    """Revenue less workshop cost per make and model, and hours rented, in the workshop and idle.

    Hours count a vehicle's time in service within [start, end). A moment with a rental
    and a workshop visit is rented time. Revenue and cost are those of all dates.
    """
    t = Tables(spark, base_dir)
    first, last = to_ts(start), to_ts(end)
    fleet = t.fleet.select("vehicle_id", "make", "model", F.greatest(first, F.col("in_fleet_on").cast("timestamp_ntz")).alias("_in"),
                           F.least(last, F.coalesce(F.col("out_of_fleet_on").cast("timestamp_ntz"), last)).alias("_out"))
    visits = t.maintenance.distinct()
    rented = current_agreements(t.agreements).select("vehicle_id", F.col("pickup_at").alias("from"), rental_end().alias("to"), F.lit(True).alias("rented"))
    repaired = visits.select("vehicle_id", F.col("taken_out_at").alias("from"), F.coalesce("completed_at", last).alias("to"), F.lit(False).alias("rented"))
    periods = (rented.unionByName(repaired).join(fleet, "vehicle_id")
               .select("vehicle_id", F.greatest("from", "_in").alias("from"), F.least("to", "_out").alias("to"), "rented")
               .filter(F.col("to") > F.col("from")))
    earned = priced_rentals(t.agreements).groupBy("vehicle_id").agg(money_sum("net").alias("_net"))
    spent = visits.groupBy("vehicle_id").agg(money_sum("cost").alias("_cost"))
    vehicles = fleet.withColumn("_service", F.greatest(F.lit(0), micros_between("_in", "_out")))
    for part in (_covered(periods, "_busy"), _covered(periods.filter("rented"), "_rented"), earned, spent):
        vehicles = vehicles.join(part, "vehicle_id", "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    hours = lambda micros: micros / F.lit(float(MICROS_PER_HOUR))
    return (vehicles.groupBy("make", "model")
            .agg(F.count("*").alias("vehicles"), total("_rented").alias("_r"), total("_busy").alias("_b"), total("_service").alias("_s"),
                 money_sum("_net").alias("revenue"), money_sum("_cost").alias("workshop_cost"))
            .withColumn("margin", (F.col("revenue") - F.col("workshop_cost")).cast("decimal(18,2)"))
            .select("make", "model", "vehicles", hours(F.col("_r")).alias("rented_hours"), hours(F.col("_b") - F.col("_r")).alias("workshop_hours"),
                    hours(F.col("_s") - F.col("_b")).alias("idle_hours"), "revenue", "workshop_cost", "margin",
                    ratio(F.col("margin").cast("double") * 24, hours(F.col("_s"))).alias("margin_per_day")))
