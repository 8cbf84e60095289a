"""Learning jobs: no-show probability and reservation demand forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import days_between, to_day, to_ts
from fleetlens.sources.tables import Tables

CATEGORICAL = ["channel", "class_code", "pickup_branch"]
NUMERIC = ["prepaid_flag", "lead_days", "log_lead_days", "quoted_rate", "has_promo",
           "same_day", "weekend"]


def booking_features(reservations: DataFrame) -> DataFrame:
    """Features known at booking time (no status or cancellation fields)."""
    lead = days_between("booked_at", "pickup_due_at")
    weekday = F.dayofweek("pickup_due_at")
    return reservations.select(
        "reservation_id", "status", "pickup_due_at",
        F.coalesce("channel", F.lit("UNKNOWN")).alias("channel"),
        F.coalesce("class_code", F.lit("UNKNOWN")).alias("class_code"),
        F.coalesce(F.col("pickup_branch_id").cast("string"), F.lit("UNKNOWN")).alias("pickup_branch"),
        F.col("prepaid").cast("double").alias("prepaid_flag"),
        F.greatest(lead, F.lit(0.0)).alias("lead_days"),
        F.log1p(F.greatest(lead, F.lit(0.0))).alias("log_lead_days"),
        F.col("quoted_daily_rate").cast("double").alias("quoted_rate"),
        (F.trim(F.coalesce("promo_code", F.lit(""))) != "").cast("double").alias("has_promo"),
        (lead < 1).cast("double").alias("same_day"),
        weekday.isin(1, 7).cast("double").alias("weekend"),
        weekday.cast("string").alias("weekday"),
        F.hour("pickup_due_at").cast("string").alias("hour"))


def no_show_pipeline() -> Pipeline:
    cats = CATEGORICAL + ["weekday", "hour"]
    index = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats],
                          handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats],
                           outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric", handleInvalid="keep")
    scaled = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    features = VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_vec" for c in cats]],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[index, onehot, numeric, scaled, features, model])


def no_show_model(spark: SparkSession, base_dir: str, split: str = "2025-07-01") -> DataFrame:
    """Train on reservations picked up before ``split``, score those on or after.

    Labelled rows are NO_SHOW (1) and COMPLETED (0). Training is distributed
    Spark ML (logistic regression on one-hot booking attributes and scaled
    numeric features); the output is one probability per scored reservation.
    """
    rows = (booking_features(Tables(spark, base_dir).reservations)
            .filter(F.col("status").isin("NO_SHOW", "COMPLETED"))
            .withColumn("label", (F.col("status") == "NO_SHOW").cast("double")))
    cut = to_ts(split)
    fitted = no_show_pipeline().fit(rows.filter(F.col("pickup_due_at") < cut))
    scored = fitted.transform(rows.filter(F.col("pickup_due_at") >= cut))
    return scored.select("reservation_id",
                         vector_to_array("probability")[1].alias("probability"))


def demand_forecast(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01",
                    horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Daily reservations per pickup branch and booked class for the next
    ``horizon_days`` after ``as_of``.

    A seasonal-average forecast: for each (branch, class, weekday) the mean
    daily reservation count (by pickup day, all statuses) over the last
    ``history_weeks`` weeks, zero days included. Counts are aggregated per day
    before anything else, and the forecast grid is each pair's own 28-day
    sequence, so work scales with branches x classes x days.
    """
    res = Tables(spark, base_dir).reservations
    start = to_day(as_of)
    first = F.date_sub(start, 7 * history_weeks)
    recent = (res.withColumn("day", F.to_date("pickup_due_at"))
              .filter((F.col("day") >= first) & (F.col("day") < start)))
    per_weekday = (recent.groupBy("pickup_branch_id", "class_code",
                                  F.dayofweek("day").alias("weekday"))
                   .agg((F.count(F.lit(1)) / F.lit(float(history_weeks))).alias("forecast")))
    # Every pair ever booked is still offered, also where nobody booked it lately.
    pairs = (res.filter(F.to_date("pickup_due_at") < start)
             .select("pickup_branch_id", "class_code").distinct())
    grid = pairs.select("pickup_branch_id", "class_code", F.explode(F.sequence(
        start, F.date_add(start, horizon_days - 1))).alias("day"))
    return (grid.withColumn("weekday", F.dayofweek("day"))
            .join(per_weekday, ["pickup_branch_id", "class_code", "weekday"], "left")
            .select("pickup_branch_id", "class_code", "day",
                    F.coalesce("forecast", F.lit(0.0)).alias("forecast_reservations")))


DEMAND_FORECAST_SQL = """
WITH recent AS (
  SELECT pickup_branch_id, class_code, CAST(pickup_due_at AS DATE) AS day FROM reservations
  WHERE CAST(pickup_due_at AS DATE) >= DATE '2026-01-01' - INTERVAL 56 DAY
    AND CAST(pickup_due_at AS DATE) < DATE '2026-01-01'),
per_weekday AS (SELECT pickup_branch_id, class_code, dayofweek(day) AS wd, count(*) / 8.0 AS f
                FROM recent GROUP BY ALL),
pairs AS (SELECT DISTINCT pickup_branch_id, class_code FROM reservations
          WHERE CAST(pickup_due_at AS DATE) < DATE '2026-01-01'),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-01-28', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT pairs.pickup_branch_id, pairs.class_code, days.day, coalesce(w.f, 0.0) AS forecast_reservations
FROM pairs CROSS JOIN days
LEFT JOIN per_weekday w ON w.pickup_branch_id IS NOT DISTINCT FROM pairs.pickup_branch_id
  AND w.class_code IS NOT DISTINCT FROM pairs.class_code AND w.wd = dayofweek(days.day)"""
