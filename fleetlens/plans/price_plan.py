"""Daily rates for the coming weeks, from demand, free vehicles and price sensitivity."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import to_day
from fleetlens.functions.money import cents, ratio
from fleetlens.operators.versions import current_agreements
from fleetlens.plans.elasticity import STEPS, completion_by_price, in_force, successive_cards
from fleetlens.plans.ml import demand_forecast
from fleetlens.plans.overbooking import booked_days
from fleetlens.sources.tables import Tables

#: Recommended rates stay within these multiples of the rate card.
LOWEST, HIGHEST = 0.8, 1.25
KEY = ["branch_id", "class_code", "day"]


def best_ratio(wanted: Column, free: Column, level: Column, slope: Column, lowest: float = LOWEST, highest: float = HIGHEST) -> Column:
    """The multiple of the card rate that earns most when `wanted` x (`level` + `slope` x
    multiple) vehicles are asked for and `free` ones are there.

    That is where price times demand peaks or, if demand there exceeds the free vehicles,
    where the two meet. If demand does not fall with the price, the card rate stays unless
    vehicles run short; so it does if nothing is wanted.
    """
    peak = -level / (2 * slope)
    sold_out = (free / wanted - level) / slope
    falling = F.least(F.greatest(peak, sold_out, F.lit(lowest)), F.lit(highest))
    short = wanted * (level + F.coalesce(slope, F.lit(0.0))) > free
    return F.when(wanted <= 0, 1.0).when(slope < 0, falling).when(short, highest).otherwise(1.0)


def expected_demand(spark: SparkSession, base_dir: str, as_of: str, days: int) -> DataFrame:
    """Vehicles that bookings not yet made would need per branch, class and day.

    New bookings of a day are its forecast less the confirmed ones. Each needs a vehicle for
    as many days as completed bookings of its class took.
    """
    reservations = Tables(spark, base_dir).reservations
    confirmed = (reservations.filter("status = 'CONFIRMED'")
                 .groupBy("pickup_branch_id", "class_code", F.to_date("pickup_due_at").alias("day")).agg(F.count(F.lit(1)).alias("confirmed")))
    new = (demand_forecast(spark, base_dir, as_of, days).join(confirmed, ["pickup_branch_id", "class_code", "day"], "left")
           .select(F.col("pickup_branch_id").alias("branch_id"), "class_code", F.col("day").alias("pickup"),
                   (F.col("forecast_reservations") - F.coalesce("confirmed", F.lit(0))).alias("new")).filter("new > 0"))
    length = F.greatest(F.datediff(F.to_date("return_due_at"), F.to_date("pickup_due_at")), F.lit(0))
    lengths = (reservations.filter("status = 'COMPLETED'").groupBy("class_code", F.least(length, F.lit(days - 1)).alias("length"))
               .agg(F.count(F.lit(1)).alias("n")))
    total = lengths.groupBy("class_code").agg(F.sum("n").alias("total"))
    still_out = (lengths.select("class_code", "n", F.explode(F.sequence(F.lit(0), "length")).alias("after"))
                 .groupBy("class_code", "after").agg(F.sum("n").alias("n")).join(total, "class_code")
                 .select("class_code", "after", ratio(F.col("n"), F.col("total")).alias("share")))
    return (new.join(still_out, "class_code").withColumn("day", F.date_add("pickup", F.col("after")))
            .filter(F.col("day") < F.date_add(to_day(as_of), days))
            .groupBy(*KEY).agg(F.sum(F.col("new") * F.col("share")).alias("wanted")))


def free_vehicles(t: Tables, as_of: str, days: int) -> DataFrame:
    """Vehicles per home branch, class and day, less those expected to be taken by confirmed
    bookings and those still out on open rentals; an overdue one counts as out on the first day."""
    last = datetime.date.fromisoformat(as_of) + datetime.timedelta(days - 1)
    until = F.least(F.greatest(F.to_date("due_back_at"), to_day(as_of)), F.lit(last))
    out = (current_agreements(t.agreements).filter("status = 'OPEN'").select("vehicle_id", until.alias("until"))
           .join(t.fleet.filter("out_of_fleet_on is null").select("vehicle_id", F.col("home_branch_id").alias("branch_id"), "class_code"), "vehicle_id")
           .select("vehicle_id", "branch_id", "class_code", F.explode(F.sequence(to_day(as_of), "until")).alias("day")).distinct()
           .groupBy(*KEY).agg(F.count(F.lit(1)).alias("out")))
    booked, _ = booked_days(t, as_of, last.isoformat())
    left = F.col("capacity") - F.col("expected") - F.coalesce("out", F.lit(0))
    return booked.join(out, KEY, "left").select(*KEY, F.greatest(left, F.lit(0.0)).alias("free"))


def daily_price_plan(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01", days: int = 28) -> DataFrame:
    """Recommended daily rate per branch, class and day, beside the rate card's.

    `wanted` is the number of vehicles that expected new bookings ask for, `free` what is left
    for them, and `rented` how many are expected to go out at the recommended rate. Branches
    and classes without a rate card take the class's base rate.
    """
    t = Tables(spark, base_dir)
    mean = lambda total: ratio(F.col(total), F.col("reservations"))
    response = completion_by_price(t, "class_code").select(
        "class_code", (F.col("slope") * STEPS).alias("slope"), (mean("sy") - F.coalesce("slope", F.lit(0.0)) * mean("sx")).alias("level"))
    grid = (free_vehicles(t, as_of, days).join(expected_demand(spark, base_dir, as_of, days), KEY, "left")
            .join(response, "class_code", "left").join(t.car_classes.select("class_code", "base_daily_rate"), "class_code", "left")
            .withColumns({"wanted": F.coalesce("wanted", F.lit(0.0)), "level": F.coalesce("level", F.lit(1.0))}))
    cards = successive_cards(t.rate_cards)
    same = (grid.branch_id == cards.branch_id) & (grid.class_code == cards.class_code) & in_force(grid.day)
    best = best_ratio(F.col("wanted"), F.col("free"), F.col("level"), F.col("slope"))
    asked = F.col("wanted") * (F.col("level") + F.coalesce("slope", F.lit(0.0)) * F.col("best"))
    return (grid.join(cards, same, "left")
            .select(grid.branch_id, grid.class_code, "day", "wanted", "free", "level", "slope", best.alias("best"),
                    F.coalesce("daily_rate", "base_daily_rate").alias("card_rate"))
            .select(*KEY, "wanted", "free", cents(F.col("card_rate")).alias("card_rate"),
                    cents((F.col("card_rate") * F.col("best")).cast("decimal(20,6)")).alias("recommended_rate"),
                    F.greatest(F.least(asked, "free"), F.lit(0.0)).alias("rented")))
