"""How many more bookings can be accepted, given that some renters never turn up."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import to_day
from fleetlens.functions.money import ratio
from fleetlens.sources.tables import Tables

RISK = 0.05


def arrivals(n: int, chance: float, most: int) -> np.ndarray:
    """Probabilities that 0 to `most` of `n` bookings turn up, each with the same chance."""
    out = np.zeros(most + 1)
    if chance <= 0 or n == 0:
        out[0] = 1
    elif chance >= 1:
        out[n : n + 1] = 1
    else:
        k = np.arange(1, min(n, most) + 1)
        logs = np.concatenate([[0.0], np.cumsum(np.log(n - k + 1) - np.log(k))])
        out[: len(logs)] = np.exp(logs + np.arange(len(logs)) * np.log(chance) + (n - np.arange(len(logs))) * np.log1p(-chance))
    return out


@lru_cache(maxsize=1 << 16)
def further_bookings(capacity: int, booked: tuple[tuple[float, int], ...], chance: float, risk: float) -> int:
    """The most additional bookings, each turning up with `chance`, for which more than
    `capacity` of all turn up with a probability of at most `risk`. `booked` counts the
    present bookings by their chance of turning up."""
    present = np.ones(1)
    for own_chance, n in booked:
        present = np.convolve(present, arrivals(n, own_chance, min(n, capacity)))[: capacity + 1]
    # If i of the present bookings turn up, at most capacity - i of the others may. A hair more than the risk allows for rounding.
    accepted = lambda more: 1 - present @ np.cumsum(arrivals(more, chance, capacity))[::-1][: len(present)] <= risk + 1e-12
    # As many as there are vehicles left can always turn up.
    low, step = max(0, capacity - sum(n for _, n in booked)), 1
    while accepted(low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if accepted(middle) else (low, middle)
    return low


def _limits(chance: float | None, risk: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            further = [further_bookings(capacity, tuple(sorted((b["chance"], b["n"]) for b in booked or [])), chance, risk) if chance else None
                       for capacity, booked in zip(batch.column("capacity").to_pylist(), batch.column("booked").to_pylist())]
            names = ["branch_id", "class_code", "day", "bookings", "capacity", "expected"]
            yield pa.record_batch([*map(batch.column, names), pa.array(further, pa.int64())], names=[*names, "further"])

    return run


def booked_days(t: Tables, start: str, end: str) -> tuple[DataFrame, float | None]:
    """Per branch, class and day, with vehicles or confirmed bookings: both their numbers, how
    many bookings are expected to turn up, and their chances. Also the chance over all bookings.

    How likely a booking turns up is learned from past ones of its channel and way of payment.
    """
    shown = [F.count_if(F.col("status") == "COMPLETED").alias("came"), F.count_if(F.col("status").isin("COMPLETED", "NO_SHOW")).alias("all")]
    overall = t.reservations.agg(*shown).select(ratio(F.col("came"), F.col("all"))).first()[0]
    chances = t.reservations.groupBy(F.col("channel").alias("_channel"), F.col("prepaid").alias("_prepaid")).agg(*shown).select(
        "_channel", "_prepaid", ratio(F.col("came"), F.col("all")).alias("_chance"))
    first, last = F.to_date("pickup_due_at"), F.to_date("return_due_at")
    confirmed = t.reservations.filter("status = 'CONFIRMED'").select(
        F.col("pickup_branch_id").alias("branch_id"), "class_code", "channel", "prepaid", first.alias("first"), F.greatest(first, last).alias("last"))
    needed = (confirmed.join(chances, F.col("channel").eqNullSafe(F.col("_channel")) & F.col("prepaid").eqNullSafe(F.col("_prepaid")), "left")
              .withColumn("first", F.greatest("first", to_day(start))).withColumn("last", F.least("last", to_day(end))).filter("first <= last")
              .select("branch_id", "class_code", F.explode(F.sequence("first", "last")).alias("day"), F.coalesce("_chance", F.lit(overall), F.lit(0.0)).alias("chance"))
              .groupBy("branch_id", "class_code", "day", "chance").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("branch_id", "class_code", "day").agg(F.sum("n").alias("bookings"), F.sum(F.col("n") * F.col("chance")).alias("expected"),
                                                             F.collect_list(F.struct("chance", "n")).alias("booked")))
    vehicles = t.fleet.filter("out_of_fleet_on is null").groupBy(F.col("home_branch_id").alias("branch_id"), "class_code").agg(F.count(F.lit(1)).alias("capacity"))
    pairs = confirmed.select("branch_id", "class_code").distinct().join(vehicles, ["branch_id", "class_code"], "full")
    days = pairs.select("branch_id", "class_code", F.coalesce("capacity", F.lit(0)).cast("bigint").alias("capacity"),
                        F.explode(F.sequence(to_day(start), to_day(end))).alias("day"))
    return (days.join(needed, ["branch_id", "class_code", "day"], "left")
            .select("branch_id", "class_code", "day", F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"), "capacity",
                    F.coalesce("expected", F.lit(0.0)).alias("expected"), "booked")), overall


def overbooking_limits(spark: SparkSession, base_dir: str, start: str = "2026-01-01", end: str = "2026-04-30", risk: float = RISK) -> DataFrame:
    """Bookings, vehicles and further bookings to accept per branch, class and coming day.

    The number of bookings that turn up follows an exact distribution of unequal chances;
    bookings with the same chance enter it together, however many they are.
    """
    days, overall = booked_days(Tables(spark, base_dir), start, end)
    return days.mapInArrow(_limits(overall, risk), "branch_id bigint, class_code string, day date, bookings bigint, capacity bigint, expected double, further bigint")
