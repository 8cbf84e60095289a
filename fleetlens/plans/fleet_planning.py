"""Decisions about vehicles: which one each booking gets, and which to move where."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import to_day
from fleetlens.operators.versions import current_agreements, rental_end
from fleetlens.plans.sql_fragments import CURRENT_AGREEMENTS_CTE
from fleetlens.sources.tables import Tables

DEFAULT_START, DEFAULT_END = "2022-01-01", "2025-12-31"


def _rentals(t: Tables) -> DataFrame:
    """Current rentals with their end and the branch where they end."""
    return current_agreements(t.agreements).select(
        "agreement_id", "vehicle_id", "pickup_branch_id", "pickup_at", rental_end().alias("end"),
        F.coalesce("return_branch_id", "pickup_branch_id").alias("end_branch_id"))


# --- vehicles for confirmed reservations --------------------------------------------

def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve each branch's reservations in turn. Only its vehicles are held in memory.

    Rows come sorted by branch, its vehicles first. As pickup times only grow, a vehicle
    that has become free stays free until it is given away."""
    branch, free, coming = None, {}, []
    for batch in batches:
        given = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            at, reservation_id, vehicle_id, rank, start, end, returns = row
            if at != branch:
                branch, free, coming = at, {}, []
            if reservation_id is None:
                heapq.heappush(coming, (start, vehicle_id, rank))
                continue
            while coming and coming[0][0] <= start:
                _, back, its_rank = heapq.heappop(coming)
                heapq.heappush(free.setdefault(its_rank, []), back)
            fitting = min((r for r, vehicles in free.items() if vehicles and r >= rank), default=None) if rank is not None else None
            if fitting is None:
                given.append((reservation_id, branch, None, None))
                continue
            chosen = heapq.heappop(free[fitting])
            if returns:
                heapq.heappush(coming, (end, chosen, fitting))
            given.append((reservation_id, branch, chosen, fitting - rank))
        columns = list(zip(*given)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                              names=["reservation_id", "pickup_branch_id", "vehicle_id", "upgrade"])


def vehicle_assignment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give each confirmed reservation a vehicle of the booked class, or the next higher one free.

    A vehicle waits where its last rental ends, from that end on, or at its home branch.
    Branches plan in parallel, each in the order of pickup times; a vehicle returned to
    the branch can be given out again. Reservations that no vehicle fits have none.
    """
    t = Tables(spark, base_dir)
    ranks = t.car_classes.select("class_code", "class_rank")
    last = _rentals(t).groupBy("vehicle_id").agg(F.max(F.struct("end", "agreement_id", "end_branch_id")).alias("last"))
    in_workshop = t.maintenance.filter("completed_at is null").select("vehicle_id")
    nothing = lambda kind: F.lit(None).cast(kind)
    vehicles = (t.fleet.filter("out_of_fleet_on is null").join(in_workshop, "vehicle_id", "left_anti")
                .join(ranks.dropna(), "class_code").join(last, "vehicle_id", "left")
                .select(F.coalesce("last.end_branch_id", "home_branch_id").alias("branch_id"), nothing("bigint").alias("reservation_id"),
                        "vehicle_id", "class_rank", F.coalesce("last.end", F.lit("0001-01-01").cast("timestamp_ntz")).alias("start"),
                        nothing("timestamp_ntz").alias("end"), nothing("boolean").alias("returns")))
    wanted = t.reservations.filter("status = 'CONFIRMED'").join(ranks, "class_code", "left").select(
        F.col("pickup_branch_id").alias("branch_id"), "reservation_id", nothing("bigint").alias("vehicle_id"), "class_rank",
        F.col("pickup_due_at").alias("start"), F.col("return_due_at").alias("end"),
        F.coalesce(F.col("return_branch_id") == F.col("pickup_branch_id"), F.lit(True)).alias("returns"))
    return (vehicles.unionByName(wanted).repartition("branch_id")
            .sortWithinPartitions("branch_id", F.col("reservation_id").isNotNull(), "start", "reservation_id")
            .mapInArrow(_assign, "reservation_id bigint, pickup_branch_id bigint, vehicle_id bigint, upgrade int"))


# --- daily moves between branches ----------------------------------------------------

def _first_evening(moment: Column) -> Column:
    """The first day whose last second is not before a moment."""
    return F.to_date(moment + F.expr("INTERVAL '0.999999' SECOND"))


def _span(rows: DataFrame, first: Column, until: Column, what: str, **also: Column) -> DataFrame:
    """Events that raise `what` by one on day `first` and lower it on day `until` (never, if null).
    Further columns go with the first event."""
    rows = rows.select("vehicle_id", first.alias("first"), until.alias("until"), *[c.alias(n) for n, c in also.items()])
    rows = rows.filter("until is null or first < until")
    start = rows.select("vehicle_id", F.col("first").alias("day"), F.lit(1).alias(what), *also)
    return start.unionByName(rows.dropna(subset=["until"]).select("vehicle_id", F.col("until").alias("day"), F.lit(-1).alias(what)), allowMissingColumns=True)


def vehicle_whereabouts(t: Tables) -> DataFrame:
    """Where each vehicle in service is in the evening: `vehicle_id`, `class_code`,
    `branch_id`, `on_rent` (else standing there), from `day` until before `until` (null: still).

    Time in the workshop is left out. One row per change, not per day: running totals
    over a vehicle's few events tell on which days it is in service, rented or in the workshop.
    """
    rentals = _rentals(t)
    covering = F.struct("pickup_at", "agreement_id", _first_evening(F.col("end")).alias("until"), "pickup_branch_id")
    events = _span(rentals, _first_evening(F.col("pickup_at")), _first_evening(F.col("end")), "rented", started=covering)
    events = events.unionByName(rentals.select("vehicle_id", _first_evening(F.col("end")).alias("day"),
                                               F.struct("end", "agreement_id", "end_branch_id").alias("ended")), allowMissingColumns=True)
    events = events.unionByName(_span(t.maintenance, _first_evening(F.col("taken_out_at")), _first_evening(F.col("completed_at")), "workshop"), allowMissingColumns=True)
    events = events.unionByName(_span(t.fleet, F.col("in_fleet_on"), F.col("out_of_fleet_on"), "service"), allowMissingColumns=True)
    changes = events.groupBy("vehicle_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rented", "workshop", "service")], F.max("started").alias("started"), F.max("ended").alias("ended"))
    by_day = Window.partitionBy("vehicle_id").orderBy("day")
    states = changes.select("vehicle_id", "day", F.lead("day").over(by_day).alias("until"),
                            *[F.sum(c).over(by_day).alias(c) for c in ("rented", "workshop", "service")],
                            F.max("started").over(by_day).alias("started"), F.max("ended").over(by_day).alias("ended"))
    states = states.filter("service > 0 and (rented > 0 or workshop <= 0)").join(t.fleet.select("vehicle_id", "class_code", "home_branch_id"), "vehicle_id")

    # Nearly always the rental that started last is the one still running. Where it ended
    # within an earlier, longer one, the rentals of those few days are looked up.
    clear = states.filter("rented <= 0 or started.until > day").select(
        "vehicle_id", "class_code", F.when(F.col("rented") > 0, F.col("started.pickup_branch_id"))
        .otherwise(F.coalesce("ended.end_branch_id", "home_branch_id")).alias("branch_id"), (F.col("rented") > 0).alias("on_rent"), "day", "until")
    nested = states.filter("rented > 0 and started.until <= day").select("vehicle_id", "class_code", "day", "until")
    running = rentals.select(F.col("vehicle_id").alias("_vehicle"), _first_evening(F.col("pickup_at")).alias("_first"), covering.alias("_rental"))
    found = (nested.join(running, (F.col("vehicle_id") == F.col("_vehicle")) & (F.col("_first") <= F.col("day")) & (F.col("_rental.until") > F.col("day")))
             .groupBy("vehicle_id", "class_code", "day", "until").agg(F.max("_rental").alias("_rental")))
    return clear.unionByName(found.select("vehicle_id", "class_code", F.col("_rental.pickup_branch_id").alias("branch_id"), F.lit(True).alias("on_rent"), "day", "until"))


def matched_moves(spare: DataFrame, group: list[str]) -> DataFrame:
    """Fill needs from spare vehicles within each group: largest first, then smaller branch.

    `spare` holds one row per group and branch, negative for a need. Both sides are laid out
    as ranges on one line of vehicles. Where a range ends a new pair begins, so each row's
    partner is the next one on the other side, and no pairs have to be tried.
    """
    gives = F.col("spare") > 0
    in_turn = Window.partitionBy(*group, gives).orderBy(F.abs("spare").desc(), "branch_id")
    line = Window.partitionBy(*group).orderBy("upto", "branch_id")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    return (spare.filter("spare != 0").withColumn("upto", F.sum(F.abs("spare")).over(in_turn))
            .select(*group, F.first(F.when(gives, F.col("branch_id")), ignorenulls=True).over(ahead).alias("from_branch_id"),
                    F.first(F.when(~gives, F.col("branch_id")), ignorenulls=True).over(ahead).alias("to_branch_id"),
                    (F.col("upto") - F.coalesce(F.lag("upto").over(line), F.lit(0))).cast("bigint").alias("vehicles"))
            .filter("vehicles > 0 and from_branch_id is not null and to_branch_id is not null"))


def fleet_rebalancing_moves(spark: SparkSession, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                            rented_per_spare: int = 9) -> DataFrame:
    """Daily transfers of vehicles of a class, within a country, to branches short of them.

    A branch should have one vehicle standing for every `rented_per_spare` on rent from it.
    Vehicles beyond that are spare, missing ones a need. Each day is judged by itself.
    """
    t = Tables(spark, base_dir)
    first, last = to_day(start), to_day(end)
    change = lambda day, by: F.struct(F.greatest(day, first).alias("day"), F.when(F.col("on_rent"), 0).otherwise(by).alias("standing"),
                                      F.when(F.col("on_rent"), by).otherwise(0).alias("on_rent"))
    changes = (vehicle_whereabouts(t).select("class_code", "branch_id", F.explode(F.array(change(F.col("day"), 1), change(F.coalesce("until", F.lit("9999-12-31").cast("date")), -1))).alias("c"))
               .select("class_code", "branch_id", "c.*").filter(F.col("day") <= last)
               .groupBy("class_code", "branch_id", "day").agg(F.sum("standing").alias("standing"), F.sum("on_rent").alias("on_rent")))
    by_day = Window.partitionBy("class_code", "branch_id").orderBy("day")
    total = lambda name: F.sum(name).over(by_day)
    spare = changes.select("class_code", "branch_id", "day", F.date_sub(F.lead("day", 1).over(by_day), 1).alias("upto"),
                           (total("standing") - F.ceil(total("on_rent") / rented_per_spare)).alias("spare")).filter("spare != 0")
    daily = (spare.join(t.rental_branches.select("branch_id", "country_code"), "branch_id")
             .select(F.explode(F.sequence("day", F.coalesce("upto", last))).alias("day"), "class_code", "country_code", "branch_id", "spare"))
    return matched_moves(daily, ["day", "class_code", "country_code"]).drop("country_code")


FLEET_REBALANCING_MOVES_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day, d + INTERVAL '23:59:59' AS t FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) r(d)),
c AS (SELECT agreement_id, vehicle_id, pickup_branch_id, pickup_at, coalesce(returned_at, due_back_at) AS e,
        coalesce(return_branch_id, pickup_branch_id) AS eb FROM current_agreements),
v AS (SELECT day, t, vehicle_id, class_code, home_branch_id FROM fleet JOIN days ON in_fleet_on <= day AND (out_of_fleet_on IS NULL OR out_of_fleet_on > day)),
r AS (SELECT day, vehicle_id, arg_max(pickup_branch_id, {'p': pickup_at, 'a': agreement_id}) AS b
      FROM v JOIN c USING (vehicle_id) WHERE pickup_at <= t AND e > t GROUP BY ALL),
l AS (SELECT day, vehicle_id, arg_max(eb, {'e': e, 'a': agreement_id}) AS b FROM v JOIN c USING (vehicle_id) WHERE e <= t GROUP BY ALL),
w AS (SELECT DISTINCT day, vehicle_id FROM v JOIN maintenance USING (vehicle_id) WHERE taken_out_at <= t AND (completed_at IS NULL OR completed_at > t)),
p AS (SELECT v.day, v.class_code, r.b IS NOT NULL AS on_rent, coalesce(r.b, l.b, home_branch_id) AS branch_id
      FROM v LEFT JOIN r USING (day, vehicle_id) LEFT JOIN l USING (day, vehicle_id) LEFT JOIN w USING (day, vehicle_id)
      WHERE r.b IS NOT NULL OR w.vehicle_id IS NULL),
s AS (SELECT day, class_code, country_code, branch_id,
        count(*) FILTER (NOT on_rent) - CAST(ceil(count(*) FILTER (on_rent) / 9) AS BIGINT) AS spare
      FROM p JOIN rental_branches USING (branch_id) GROUP BY ALL),
g AS (SELECT *, sum(abs(spare)) OVER (PARTITION BY day, class_code, country_code, spare > 0 ORDER BY abs(spare) DESC, branch_id) AS upto FROM s WHERE spare <> 0)
SELECT a.day, a.class_code, a.branch_id AS from_branch_id, b.branch_id AS to_branch_id,
  CAST(least(a.upto, b.upto) - greatest(a.upto - a.spare, b.upto + b.spare) AS BIGINT) AS vehicles
FROM g a JOIN g b ON a.day = b.day AND a.class_code = b.class_code AND a.country_code = b.country_code
  AND a.spare > 0 AND b.spare < 0 AND a.upto > b.upto + b.spare AND b.upto > a.upto - a.spare"""
