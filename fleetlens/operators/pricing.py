"""Pricing of completed rentals.

rental_days counts started 24-hour periods from pickup to return (at least one);
net = rental_days x daily_rate x (1 - discount_rate) and tax = net x tax_rate,
each rounded half-up to cents before any summing; gross = net + tax. All
arithmetic stays in exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from fleetlens.functions.money import cents
from fleetlens.operators.versions import closed_agreements


def billable_days(pickup: str | Column, returned: str | Column) -> Column:
    """Started 24-hour periods between two timestamps, never below 1."""
    micros = micros_between(pickup, returned)
    started = F.floor((micros + F.lit(MICROS_PER_DAY - 1)) / F.lit(MICROS_PER_DAY))
    return F.greatest(F.lit(1), started).cast("int")


def add_prices(rentals: DataFrame) -> DataFrame:
    """Add rental_days, net, tax and gross to rows holding pickup/return and rates."""
    days = billable_days("pickup_at", "returned_at")
    net = cents(F.col("rental_days").cast("decimal(10,0)") * F.col("daily_rate")
                * (F.lit(1) - F.col("discount_rate")))
    tax = cents(F.col("net") * F.col("tax_rate"))
    # Each stage refers to the previous one's columns, so no expression is copied
    # into the next and plan analysis stays cheap.
    return (rentals.select("*", days.alias("rental_days"))
            .select("*", net.alias("net"))
            .select("*", tax.alias("tax"))
            .select("*", (F.col("net") + F.col("tax")).cast("decimal(18,2)").alias("gross")))


def priced_rentals(agreements: DataFrame) -> DataFrame:
    """Current closed agreements with all their columns plus the four amounts."""
    return add_prices(closed_agreements(agreements))


def late_hours(grace_minutes: int = 59) -> Column:
    """Started hours between due and return time; null within the grace period."""
    late = micros_between("due_back_at", "returned_at")
    hours = F.floor((late + F.lit(MICROS_PER_HOUR - 1)) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return F.when(late > F.lit(grace_minutes * 60_000_000), hours)


def late_fee(hours: Column) -> Column:
    """A quarter of the daily rate per hour, or a full day's rate for over three hours."""
    return cents(F.when(hours > 3, F.col("daily_rate")).otherwise(hours.cast("decimal(20,0)") * F.col("daily_rate") / F.lit(4)))


PRICE_COLUMNS = ["agreement_id", "rental_days", "net", "tax", "gross"]


def price_agreements(agreements: DataFrame) -> DataFrame:
    """agreement_id, rental_days, net, tax, gross per completed rental."""
    return priced_rentals(agreements).select(*PRICE_COLUMNS)
