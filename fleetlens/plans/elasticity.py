"""How bookings react to the quoted price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.money import ratio
from fleetlens.sources.tables import Tables

#: The price ratio is counted in steps of 1/10,000, so all sums are exact.
STEPS = 10_000


def successive_cards(rate_cards: DataFrame) -> DataFrame:
    """Rate cards with `next_from`, the day on which the next card of branch and class starts."""
    by_start = Window.partitionBy("branch_id", "class_code").orderBy("valid_from", "rate_card_id")
    return rate_cards.select("branch_id", "class_code", "valid_from", "daily_rate", F.lead("valid_from").over(by_start).alias("next_from"))


def in_force(day: Column) -> Column:
    """Whether a row of `successive_cards` is the last card that started by `day`."""
    return (day >= F.col("valid_from")) & (F.col("next_from").isNull() | (day < F.col("next_from")))


def completion_by_price(t: Tables, *by: str) -> DataFrame:
    """Straight line of outcome (1 if completed, 0 if cancelled or not shown up) on quoted
    rate / card rate: its `slope`, null if all ratios are equal, and the sums behind it."""
    cards = successive_cards(t.rate_cards).withColumnRenamed("branch_id", "pickup_branch_id")
    steps = F.round(F.col("quoted_daily_rate") / F.col("daily_rate") * STEPS).cast("decimal(18,0)")
    points = (t.reservations.filter(F.col("status").isin("COMPLETED", "CANCELLED", "NO_SHOW"))
              .join(cards.filter("daily_rate > 0"), ["pickup_branch_id", "class_code"]).filter(in_force(F.to_date("pickup_due_at")))
              .select(*by, steps.alias("x"), F.when(F.col("status") == "COMPLETED", 1).otherwise(0).alias("y")))
    exact = lambda total: F.sum(total).cast("decimal(38,0)")
    sums = points.groupBy(*by).agg(
        F.count("*").alias("reservations"), exact("x").alias("sx"), exact("y").alias("sy"),
        exact(F.col("x") * F.col("x")).alias("sxx"), exact(F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("reservations")
    return sums.withColumn("slope", ratio(n * F.col("sxy") - F.col("sx") * F.col("sy"), n * F.col("sxx") - F.col("sx") * F.col("sx")))


def class_price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in the completion of reservations per change in the quoted rate, relative
    to the rate card, for each vehicle class and booking channel.

    Takes the elasticity of the line of `completion_by_price` at the mean. The card is the
    last one of branch and class that started by the day of pickup; reservations
    without one are left out. Null if all ratios are equal or nothing was completed.
    """
    n = F.col("reservations")
    return completion_by_price(Tables(spark, base_dir), "class_code", "channel").select(
        "class_code", "channel", "reservations", ratio(F.col("sy"), n).alias("completion_rate"),
        ratio(F.col("sx"), n * STEPS).alias("mean_ratio"),
        F.round(F.col("slope") * ratio(F.col("sx"), F.col("sy")), 6).alias("elasticity"))


CLASS_PRICE_ELASTICITY_SQL = """
WITH c AS (SELECT r.class_code, r.channel, r.status = 'COMPLETED' AS done,
    CAST(r.quoted_daily_rate * 100 AS BIGINT) AS q, CAST(k.daily_rate * 100 AS BIGINT) AS d,
    row_number() OVER (PARTITION BY r.reservation_id, r.booked_at ORDER BY k.valid_from DESC, k.rate_card_id DESC) AS n
  FROM (SELECT * FROM reservations WHERE status IN ('COMPLETED', 'CANCELLED', 'NO_SHOW')) r
  JOIN rate_cards k ON k.branch_id = r.pickup_branch_id AND k.class_code = r.class_code
    AND k.valid_from <= CAST(r.pickup_due_at AS DATE)),
p AS (SELECT class_code, channel, CAST(done AS INTEGER) AS y, ((20000 * q + d) // (2 * d)) / 10000.0 AS x
      FROM c WHERE n = 1 AND d > 0)
SELECT class_code, channel, count(*) AS reservations, avg(y) AS completion_rate, avg(x) AS mean_ratio,
  CASE WHEN min(x) < max(x) AND max(y) = 1 THEN round(regr_slope(y, x) * avg(x) / avg(y), 6) END AS elasticity
FROM p GROUP BY class_code, channel"""
