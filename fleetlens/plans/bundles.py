"""Optional extras that are often taken together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.versions import closed_agreements
from fleetlens.sources.scratch import materialize
from fleetlens.sources.tables import Tables


def extras_bundles(spark: SparkSession, base_dir: str, least_per_thousand: int = 1) -> DataFrame:
    """Sets of two or more extras that enough completed rentals hold completely.

    ``lift`` compares how often the extras go together with how often they would if
    renters chose each by itself. Frequent sets are grown from frequent smaller ones, so
    rare combinations are never listed.
    """
    baskets = closed_agreements(Tables(spark, base_dir).agreements).select(
        F.array_distinct(F.array_compact(F.coalesce("extras", F.array().cast("array<string>")))).alias("items"))
    n = baskets.count()
    # A little less than asked for, as the share is inexact; the exact limit follows.
    found = FPGrowth(itemsCol="items", minSupport=0.999 * least_per_thousand / 1000).fit(baskets).freqItemsets
    frequent = materialize(found.filter(F.col("freq") * 1000 >= n * least_per_thousand), "bundles")
    single = frequent.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("item_share"))
    return (frequent.filter(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
            .select("items", "freq", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items", "freq").agg(F.product("item_share").alias("by_chance"))
            .select(F.array_join("items", "+").alias("bundle"), F.size("items").alias("size"), F.col("freq").alias("rentals"),
                    (F.col("freq") / n).alias("share"), (F.col("freq") / n / F.col("by_chance")).alias("lift")))
