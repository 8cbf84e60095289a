"""Running a caller's parameterised Spark SQL over the rental tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import RENTAL_TABLES, Tables

# A sample statement: completed reservations and quoted value per channel in a period.
CHANNEL_MIX_SQL = """
SELECT channel, count(*) AS reservations,
       count_if(status = 'COMPLETED') AS completed,
       CAST(sum(quoted_daily_rate) AS DECIMAL(18,2)) AS quoted_value
FROM reservations
WHERE pickup_due_at >= CAST(:start AS TIMESTAMP_NTZ) AND pickup_due_at < CAST(:end AS TIMESTAMP_NTZ)
GROUP BY channel"""


def register_tables(spark: SparkSession, base_dir: str, names=RENTAL_TABLES) -> None:
    """Register each rental table as a temporary view under its own name."""
    t = Tables(spark, base_dir)
    for name in names:
        getattr(t, name).createOrReplaceTempView(name)


def run_query(spark: SparkSession, base_dir: str, sql: str = CHANNEL_MIX_SQL,
              params: dict | None = None) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) over the rental tables.

    Parameters are bound by Spark, never pasted into the text, and the statement
    goes through the same optimizer as the DataFrame jobs (pruning, pushdown).
    The tables hold wall-clock times (TIMESTAMP_NTZ): pass times as text and
    cast them in the statement, so no session time zone is involved.
    """
    register_tables(spark, base_dir)
    if params is None:
        params = {"start": "2024-01-01 00:00:00", "end": "2025-01-01 00:00:00"}
    return spark.sql(sql, args=params)


RUN_QUERY_SQL = """
SELECT channel, count(*) AS reservations,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       CAST(sum(quoted_daily_rate) AS DECIMAL(18,2)) AS quoted_value
FROM reservations
WHERE pickup_due_at >= TIMESTAMP '2024-01-01' AND pickup_due_at < TIMESTAMP '2025-01-01'
GROUP BY channel"""
