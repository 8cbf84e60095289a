"""Intermediate tables on the cluster's shared folder.

A job that reads an intermediate result more than once, or loops, writes it here
and reads it back. The files survive the loss of an executor, the query plan
starts anew from them, and Spark knows their size when it picks a join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetlens.session import storage_root


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared storage folder and
    return a DataFrame that reads it."""
    spark = df.sparkSession
    path = f"{storage_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
