"""Exact lower quantiles per group without sorting a whole group in one task.

The lower q-quantile of a group is the smallest value v such that at least a
share q of the group's values are <= v, i.e. the value at rank r = ceil(q * n)
in sorted order.

1. One aggregation per group gives n and, from ``percentile_approx``, two
   values bracketing rank r: the summary's rank error is at most n / accuracy,
   so asking for the ranks q -/+ delta (delta a few times 1 / accuracy) yields a
   bracket that is guaranteed to contain the exact answer.
2. A second pass counts, per group, the values below the bracket and keeps
   only the values inside it, combined map-side as (group, value, count).
3. A running count over those few distinct values, offset by the count below,
   finds the value covering rank r.

Only about 2 * delta * n values per group and quantile reach step 3, so no
task ever sorts a whole group, however large or skewed it is.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _target_rank(n, q: float):
    """ceil(q * n) in exact integer arithmetic."""
    frac = Fraction(q).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def _keyed(df: DataFrame, group_cols: list[str], tag: str) -> DataFrame:
    """``df`` with its group columns renamed, so it can be joined back to its source."""
    return df.select(*[F.col(c).alias(f"{tag}{i}") for i, c in enumerate(group_cols)],
                     *[c for c in df.columns if c not in group_cols])


def _join_groups(left: DataFrame, right: DataFrame, group_cols: list[str], tag: str,
                 how: str = "inner") -> DataFrame:
    """Join on the group columns (NULL groups match NULL groups)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{tag}{i}"))
                                       for i, c in enumerate(group_cols)])
    keyed = _keyed(right, group_cols, tag)
    return left.join(keyed, cond, how).drop(*[f"{tag}{i}" for i in range(len(group_cols))])


def lower_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """One row per group with a column per named quantile (NULL values ignored)."""
    delta = 4.0 / accuracy
    values = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).alias("_v"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, q in quantiles.items():
        aggs.append(F.percentile_approx(
            "_v", [max(0.0, q - delta), min(1.0, q + delta)], accuracy).alias(f"_b_{name}"))
    bounds = values.groupBy(*group_cols).agg(*aggs)
    joined = _join_groups(values, bounds, group_cols, "_bk")

    below = joined.groupBy(*group_cols).agg(
        F.first("_n").alias("_n"),
        *[F.count_if(F.col("_v") < F.col(f"_b_{name}")[0]).alias(f"_below_{name}")
          for name in quantiles])
    inside = F.array(*[
        F.when(F.col("_v").between(F.col(f"_b_{name}")[0], F.col(f"_b_{name}")[1]),
               F.lit(name)) for name in quantiles])
    bracketed = (joined.select(*group_cols, "_v", F.explode(F.array_compact(inside)).alias("_q"))
                 .groupBy(*group_cols, "_q", "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    ordered = Window.partitionBy(*group_cols, "_q").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = bracketed.withColumn("_cum", F.sum("_cnt").over(ordered))
    located = _join_groups(running, below, group_cols, "_lk")
    picks = []
    for name, q in quantiles.items():
        rank = _target_rank(F.col("_n"), q)
        upto = F.col(f"_below_{name}") + F.col("_cum")
        covers = (F.col("_q") == name) & (upto - F.col("_cnt") < rank) & (rank <= upto)
        picks.append(F.max(F.when(covers, F.col("_v"))).alias(name))
    found = located.groupBy(*group_cols).agg(*picks)
    return _join_groups(below.select(*group_cols), found, group_cols, "_fk", "left")
