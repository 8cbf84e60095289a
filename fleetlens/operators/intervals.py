"""Interval operators: running maxima over ordered rentals, and event sweeps.

``prior_max`` answers "what is the largest value among all earlier rows of the
same key?" (for instance the latest return time among a vehicle's earlier
rentals). A plain window partitioned by the key puts every row of a key in one
task, which stalls when one key is hot. The scan here works in two levels:

1. rows are windowed per (key, bucket), where the bucket is a coarse slice of
   the leading order column (a month of pickups), giving the maximum over the
   earlier rows of the same bucket;
2. each (key, bucket) reports its own maximum; a window over these small
   summaries gives, per bucket, the maximum of all earlier buckets (the carry);
3. the carry is joined back and combined with the in-bucket maximum.

A hot key is thus spread over as many tasks as it has buckets, and the second
level only ever sees one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_max(df: DataFrame, key: str, order: list[Column | str], value: Column,
              out: str, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: max of ``value`` over the rows of the same ``key`` that come
    strictly earlier in ``order`` (NULL when there are none).

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    the month of the first order column). ``order`` must be a total order
    within a key. Without ``bucket`` one window does it, which suits keys with a
    short history, such as the rentals of a vehicle.
    """
    if bucket is None:
        before = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value).over(before))
    staged = df.withColumn("_bucket", bucket).withColumn("_value", value)
    # Bucket maxima come straight from the rows (combined map-side), so the
    # window below is evaluated once.
    per_bucket = staged.groupBy(key, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local", F.max("_value").over(in_bucket))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_bucket",
                              F.max("_bucket_max").over(earlier).alias("_carry"))
    combined = F.when(F.col("_carry").isNull(), F.col("_local")).when(
        F.col("_local").isNull(), F.col("_carry")).otherwise(
        F.greatest("_local", "_carry"))
    # The carries grow with the rows: never broadcast them.
    return (staged.join(carry.hint("merge"), [key, "_bucket"], "left")
            .withColumn(out, combined)
            .drop("_bucket", "_value", "_local", "_carry"))
