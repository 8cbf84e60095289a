"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str, salt_from: str,
                           buckets: int = 1024) -> DataFrame:
    """``left.join(right, key, "left")`` for a key that is often NULL on the left.

    NULL keys never match, but a shuffled join would still send all of them to
    one partition. They get a salted stand-in key (spread by ``salt_from``) and
    a flag no right row carries, so they spread out and still find no partner.
    ``right`` must have ``key`` and no column named ``_join_key``/``_no_key``.

    ``right`` is taken to grow with the business. Spark judges a table by its compressed
    files, and millions of keys may take a few megabytes there, so it would be broadcast
    through the driver: the sides are always sorted and merged instead.
    """
    missing = F.col(key).isNull()
    salt = F.pmod(F.xxhash64(salt_from), F.lit(buckets)).cast(left.schema[key].dataType)
    keyed = left.select("*", F.coalesce(F.col(key), salt).alias("_join_key"),
                        missing.alias("_no_key"))
    others = [c for c in right.columns if c != key]
    right_keyed = right.select(F.col(key).alias("_join_key"), F.lit(False).alias("_no_key"),
                               *others)
    return keyed.join(right_keyed.hint("merge"), ["_join_key", "_no_key"], "left").drop("_join_key", "_no_key")
