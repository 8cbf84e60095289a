"""Mixing sources to target weights.

Each source gets a share of the corpus size by its weight, but never more than a
set number of repetitions of itself; what a source cannot take is shared among
the others by weight. A document is then taken floor(rate) times, and once more
with a probability equal to the fraction, decided by a hash of the document. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Runs of anything but white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Target size per source from `source` and `source_size`, one row each.

    Sources in code point order, null last, take the weights in turn. Capping a
    source and sharing its excess by weight until none is above its cap ends at
    one water level: a source's target is the smaller of its cap and its weight
    times the level. Sources reach their caps in the order of cap per weight, so
    running totals in that order give the level.
    """
    names = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(names) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left)
    level = level.withColumn("level", F.first(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")), ignorenulls=True)
                             .over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS,
                seed: int = 0) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to each row of `docs`.

    Reads `doc_id`, `text` and `source`; all other columns are kept, except that
    columns with the added names are replaced. Size is the number of words, 0 for
    null or blank text. Null is a source like any other. Rows that repeat a doc_id
    and text share their decision, and reruns agree whatever the partitions. An
    empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    totals = materialize(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = materialize(source_targets(totals, weights, most_repeats), "targets").withColumnRenamed("source", "_source")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("bigint")
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", copies))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of each row of the whole documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
