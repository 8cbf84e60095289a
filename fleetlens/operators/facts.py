"""The rental fact table: one priced row per completed rental with its vehicle
class, renter, pickup-branch geography and booking channel.

Dimension joins are left joins so the fact count always equals the number of
priced rentals. Spark sizes each dimension at planning time and again at
runtime (adaptive execution): the fixed-size branch list is broadcast, while
the fleet, which grows with the business, is broadcast only while it stays
under ``spark.sql.autoBroadcastJoinThreshold`` and is otherwise sort-merge
joined, with adaptive skew-join splitting for hot keys. Reservations are always
sort-merge joined. Walk-in rentals (NULL reservation_id) are salted so they never
pile up in one partition of the booking join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import left_join_nullable_key
from fleetlens.operators.pricing import priced_rentals

FACT_COLUMNS = [
    "agreement_id", "renter_id", "vehicle_id", "class_code", "pickup_branch_id",
    "branch_code", "country_code", "region_name", "channel", "pickup_date",
    "rental_days", "net", "tax", "gross",
]


VEHICLE_COLUMNS = {"class_code"}
BRANCH_COLUMNS = {"branch_code", "country_code", "region_name"}
BOOKING_COLUMNS = {"channel"}


def rental_facts(agreements: DataFrame, fleet: DataFrame, branches: DataFrame,
                 reservations: DataFrame, extra: tuple[str, ...] = (),
                 needs: set[str] | None = None) -> DataFrame:
    """Priced rentals joined to class, branch geography and booking channel.

    ``needs`` names the dimension columns the caller uses; only the dimension
    tables providing them are joined (a left join on a unique key never
    changes the rental rows, but Spark cannot prove that and would otherwise
    read and shuffle, say, all reservations for a report that ignores the
    channel). ``None`` joins everything. ``extra`` names further agreement
    columns to carry along.
    """
    needs = set(FACT_COLUMNS) if needs is None else set(needs)
    facts = priced_rentals(agreements).select(
        "agreement_id", "reservation_id", "renter_id", "vehicle_id",
        "pickup_branch_id", "pickup_at", "rental_days", "net", "tax", "gross", *extra)
    if needs & VEHICLE_COLUMNS:
        facts = facts.join(fleet.select("vehicle_id", "class_code"), "vehicle_id", "left")
    if needs & BRANCH_COLUMNS:
        geo = branches.select(F.col("branch_id").alias("pickup_branch_id"),
                              "branch_code", "country_code", "region_name")
        facts = facts.join(geo, "pickup_branch_id", "left")
    if needs & BOOKING_COLUMNS:
        # Walk-ins have no reservation; their NULL keys are salted, not shuffled together.
        facts = left_join_nullable_key(facts, reservations.select("reservation_id", "channel"),
                                       "reservation_id", "agreement_id")
    present = set(facts.columns) | {"pickup_date"}
    columns = [F.to_date("pickup_at").alias("pickup_date") if c == "pickup_date" else F.col(c)
               for c in FACT_COLUMNS if c in present]
    return facts.select(*columns, *extra)


def filter_facts(facts: DataFrame, start: str | None = None, end: str | None = None,
                 **dims: list) -> DataFrame:
    """Rentals picked up in [start, end) whose dimension columns take listed values."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("pickup_date") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("pickup_date") < F.to_date(F.lit(end)))
    for column, values in dims.items():
        if values is not None:
            cond = cond & F.col(column).isin(list(values))
    return facts.filter(cond)
