"""Different renters in any period, from stored summaries.

Counts of different renters cannot be added up over days or branches, but sketches of
them can be merged. A summary holds one sketch and the exact number of reservations per
branch and day, and per branch and month, so that a long period needs few of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import to_day
from fleetlens.session import storage_root
from fleetlens.sources.tables import Tables

DEFAULT_PERIODS = (("2022-01-01", "2025-12-31"), ("2024-02-20", "2024-09-03"), ("2025-07-05", "2025-07-05"))
#: 2^14 registers have a standard error of 0.8%, a sixth of the 5% promised.
LOG_REGISTERS = 14


def write_renter_summaries(reservations: DataFrame, path: str) -> None:
    """Summarise reservations by branch and the day they are due to start, into a new table at `path`."""
    days = reservations.select("pickup_branch_id", "renter_id", F.to_date("pickup_due_at").alias("first"))
    by_day = days.groupBy("pickup_branch_id", "first").agg(
        F.hll_sketch_agg("renter_id", F.lit(LOG_REGISTERS)).alias("renters"), F.count(F.lit(1)).alias("reservations"))
    by_day.select("pickup_branch_id", "first", F.col("first").alias("last"), "renters", "reservations").write.parquet(f"{path}/part=days")
    merged = [F.hll_union_agg("renters").alias("renters"), F.sum("reservations").alias("reservations")]
    stored = reservations.sparkSession.read.parquet(f"{path}/part=days")
    by_month = stored.groupBy("pickup_branch_id", F.trunc("first", "month").alias("first")).agg(*merged)
    by_month.select("pickup_branch_id", "first", F.last_day("first").alias("last"), "renters", "reservations").write.parquet(f"{path}/part=months")


def renters_in_periods(spark: SparkSession, path: str, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Reservations and different renters per period and branch, and for all branches (null).

    Periods are pairs of first and last day, both included. They are answered from the
    summaries at `path` alone: whole months by those of months, the rest by those of days.
    """
    wanted = F.array(*[F.struct(to_day(first).alias("first_day"), to_day(last).alias("last_day")) for first, last in dict.fromkeys(map(tuple, periods))])
    inside = lambda first, last: lambda p: (p.first_day <= first) & (last <= p.last_day)
    month = (F.trunc("first", "month"), F.last_day("first"))
    summaries = spark.read.parquet(path)
    whole_months = summaries.filter("part = 'months'").select("*", F.explode(F.filter(wanted, inside(*month))).alias("p"))
    single_days = summaries.filter("part = 'days'").select("*", F.explode(F.filter(
        wanted, lambda p: inside(F.col("first"), F.col("last"))(p) & ~inside(*month)(p))).alias("p"))
    merged = [F.hll_union_agg("renters").alias("renters"), F.sum("reservations").cast("bigint").alias("reservations")]
    keys = ["first_day", "last_day"]
    branches = whole_months.unionByName(single_days).select("p.*", "pickup_branch_id", "renters", "reservations").groupBy(*keys, "pickup_branch_id").agg(*merged)
    everywhere = branches.groupBy(*keys).agg(*merged)
    # A period without reservations still has its line for all branches.
    everywhere = spark.range(1).select(F.inline(wanted)).join(everywhere, keys, "left")
    counted = [F.coalesce("reservations", F.lit(0)).cast("bigint").alias("reservations"),
               F.coalesce(F.hll_sketch_estimate("renters"), F.lit(0)).cast("bigint").alias("renters")]
    return (branches.filter("pickup_branch_id is not null").select(*keys, "pickup_branch_id", *counted)
            .unionByName(everywhere.select(*keys, F.lit(None).cast("bigint").alias("pickup_branch_id"), *counted)))


def distinct_renters_any_period(spark: SparkSession, base_dir: str, periods: Sequence[tuple[str, str]] = DEFAULT_PERIODS) -> DataFrame:
    """Summarise the reservations into a new table and answer the periods from it."""
    path = f"{storage_root(spark)}/renter_summaries/{uuid.uuid4().hex}"
    write_renter_summaries(Tables(spark, base_dir).reservations, path)
    return renters_in_periods(spark, path, periods)
