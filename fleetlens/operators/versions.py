"""Agreement versions: picking the current state of each rental.

The agreement export holds several rows per agreement_id (an earlier OPEN row,
corrections, re-sent copies, late exports). The current state is the row with
the greatest updated_at, then the greatest exported_at; rows still tied are
identical copies, so any of them will do.

``row_number() ... = 1`` lets Spark plan a WindowGroupLimit: each map task keeps
only its best row per agreement before the shuffle, so the exchange carries at
most one row per agreement and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _latest_first():
    return Window.partitionBy("agreement_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("exported_at").desc_nulls_last())


def latest_versions(agreements: DataFrame) -> DataFrame:
    """One row per agreement_id: its latest version (VOID kept)."""
    columns = agreements.columns
    return (agreements.select("*", F.row_number().over(_latest_first()).alias("_version_rank"))
            .filter(F.col("_version_rank") == 1)
            .select(*columns))


def current_agreements(agreements: DataFrame) -> DataFrame:
    """Latest version per agreement, VOID rentals removed."""
    return latest_versions(agreements).filter(F.col("status") != "VOID")


def closed_agreements(agreements: DataFrame) -> DataFrame:
    """Latest version per agreement when it is CLOSED and has a return time."""
    return (latest_versions(agreements)
            .filter((F.col("status") == "CLOSED") & F.col("returned_at").isNotNull()))


def rental_end(df: DataFrame | None = None):
    """End of a rental's period: returned_at, or due_back_at while still out."""
    return F.coalesce(F.col("returned_at"), F.col("due_back_at"))
