"""What each month's revenue was believed to be at every monthly close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import month_start
from fleetlens.functions.money import MONEY
from fleetlens.operators.pricing import add_prices
from fleetlens.sources.tables import Tables

FIRST_CLOSE, LAST_CLOSE = "2022-02-01", "2026-06-01"


def revenue_restatements(spark: SparkSession, base_dir: str, first_close: str = FIRST_CLOSE, last_close: str = LAST_CLOSE) -> DataFrame:
    """Rentals and revenue per month as known at each close, and the change since the last one.

    Closes are at midnight on the first of a month and know what was exported before. Each
    agreement is followed through the closes once: where its newest known version changes,
    the old amount is taken back and the new one added. No close is computed from scratch.
    """
    first, last = (F.lit(day).cast("date") for day in (first_close, last_close))
    exports = Tables(spark, base_dir).agreements
    completed = (F.col("status") == "CLOSED") & F.col("returned_at").isNotNull()
    versions = add_prices(exports).select(
        "agreement_id", F.greatest(F.add_months(month_start(F.col("exported_at")), 1), first).alias("close_date"),
        F.struct("updated_at", "exported_at", F.when(completed, month_start(F.col("pickup_at"))).alias("month"), F.when(completed, F.col("net")).alias("net")).alias("v"))
    by_close = Window.partitionBy("agreement_id").orderBy("close_date")
    known = (versions.filter(F.col("close_date") <= last).groupBy("agreement_id", "close_date").agg(F.max("v").alias("v"))
             .select("agreement_id", "close_date", F.max("v").over(by_close).alias("now")).withColumn("before", F.lag("now").over(by_close)))
    part = lambda side, sign: F.struct(F.col(f"{side}.month").alias("month"), F.lit(sign).alias("rentals"), (sign * F.col(f"{side}.net")).cast(MONEY).alias("net"))
    changes = (known.select("close_date", F.inline(F.array(part("now", 1), part("before", -1)))).filter("month is not null")
               .groupBy("month", "close_date").agg(F.sum("rentals").alias("rentals"), F.sum("net").alias("change")))
    # A month stays as it is until the close with its next change.
    by_month = Window.partitionBy("month").orderBy("close_date")
    upto = F.coalesce(F.add_months(F.lead("close_date").over(by_month), -1), last)
    states = changes.select("month", F.col("close_date").alias("changed_on"), upto.alias("upto"), F.sum("rentals").over(by_month).alias("rentals"),
                            F.sum("change").over(by_month).cast(MONEY).alias("revenue"), "change")
    return (states.select("*", F.explode(F.sequence("changed_on", "upto", F.expr("INTERVAL 1 MONTH"))).alias("close_date"))
            .select("close_date", "month", "rentals", "revenue",
                    F.when(F.col("close_date") == F.col("changed_on"), F.col("change")).otherwise(0).cast(MONEY).alias("change")))


REVENUE_RESTATEMENTS_SQL = """
WITH c AS (SELECT CAST(d AS DATE) AS close_date FROM range(TIMESTAMP '2022-02-01', TIMESTAMP '2026-06-02', INTERVAL 1 MONTH) r(d)),
k AS (SELECT close_date, a.* FROM c JOIN agreements a ON a.exported_at < c.close_date
      QUALIFY row_number() OVER (PARTITION BY close_date, agreement_id ORDER BY updated_at DESC, exported_at DESC) = 1),
p AS (SELECT close_date, CAST(date_trunc('month', pickup_at) AS DATE) AS month, CAST(round(CAST(
        greatest(1, (date_diff('microsecond', pickup_at, returned_at) + 86399999999) // 86400000000) AS DECIMAL(10,0)) * daily_rate * (1 - discount_rate), 2) AS DECIMAL(18,2)) AS net
      FROM k WHERE status = 'CLOSED' AND returned_at IS NOT NULL),
s AS (SELECT close_date, month, count(*) AS rentals, sum(net) AS revenue FROM p GROUP BY ALL),
f AS (SELECT month, min(close_date) AS first FROM s GROUP BY month),
g AS (SELECT c.close_date, f.month, coalesce(rentals, 0) AS rentals, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
      FROM f JOIN c ON c.close_date >= f.first LEFT JOIN s ON s.close_date = c.close_date AND s.month = f.month)
SELECT *, CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY month ORDER BY close_date), 0) AS DECIMAL(18,2)) AS change FROM g"""
