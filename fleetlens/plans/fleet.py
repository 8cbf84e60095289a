"""Fleet jobs: availability, occupancy, double bookings, idle time, odometer
checks, branch stock movement and vehicle life-cycle figures.

Rental periods are half-open ``[pickup_at, end)`` where ``end`` is returned_at,
or due_back_at while the vehicle is still out; touching periods never clash.
Per-vehicle scans use one window, as a vehicle has few rentals; per-branch day series are built
from pre-aggregated deltas so their size depends on branches x days only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import MICROS_PER_HOUR, epoch_micros, micros_between, to_day, to_ts
from fleetlens.functions.money import MONEY, ratio
from fleetlens.operators.intervals import prior_max
from fleetlens.operators.pricing import late_fee, late_hours, priced_rentals
from fleetlens.operators.versions import current_agreements, latest_versions, rental_end
from fleetlens.plans.sql_fragments import CURRENT_AGREEMENTS_CTE
from fleetlens.sources.tables import Tables


def _current_periods(agreements: DataFrame, *extra: str) -> DataFrame:
    return current_agreements(agreements).select(
        "agreement_id", "vehicle_id", "pickup_at", rental_end().alias("end"), *extra)


# --- double bookings, idle gaps, odometer continuity --------------------------

def vehicle_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals that start before an earlier rental of the same vehicle has ended.

    The blocking rental is the earlier one with the latest end (lowest
    agreement_id on ties); comparing with the running maximum rather than the
    previous row also catches rentals nested inside a long earlier one.
    """
    periods = _current_periods(Tables(spark, base_dir).agreements)
    blocker = F.struct(F.col("end").alias("end"), (-F.col("agreement_id")).alias("neg_id"))
    scanned = prior_max(periods, "vehicle_id", ["pickup_at", "end", "agreement_id"],
                        blocker, "_blocker")
    return (scanned.filter(F.col("pickup_at") < F.col("_blocker.end"))
            .select("agreement_id", "vehicle_id", "pickup_at",
                    (-F.col("_blocker.neg_id")).alias("blocking_agreement_id"),
                    F.col("_blocker.end").alias("blocking_end")))


VEHICLE_DOUBLE_BOOKINGS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
c AS (SELECT agreement_id, vehicle_id, pickup_at, coalesce(returned_at, due_back_at) AS e
      FROM current_agreements),
s AS (SELECT *, max({'e': e, 'n': -agreement_id}) OVER (PARTITION BY vehicle_id
        ORDER BY pickup_at, e, agreement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
      FROM c)
SELECT agreement_id, vehicle_id, pickup_at, -b.n AS blocking_agreement_id, b.e AS blocking_end
FROM s WHERE pickup_at < b.e"""


def vehicle_idle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle spells between a vehicle's rentals and its longest idle spell."""
    periods = _current_periods(Tables(spark, base_dir).agreements)
    scanned = prior_max(periods, "vehicle_id", ["pickup_at", "agreement_id"],
                        F.col("end"), "_prev_end")
    gap = micros_between("_prev_end", "pickup_at")
    positive = F.when(gap > 0, gap / F.lit(float(MICROS_PER_HOUR)))
    per_vehicle = scanned.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(positive).alias("gaps"),
        F.avg(positive).alias("mean_gap_hours"),
        F.max(positive).alias("max_gap_hours"))
    return per_vehicle.filter(F.col("rentals") >= 2)


VEHICLE_IDLE_GAPS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
c AS (SELECT agreement_id, vehicle_id, pickup_at, coalesce(returned_at, due_back_at) AS e
      FROM current_agreements),
s AS (SELECT *, max(e) OVER (PARTITION BY vehicle_id ORDER BY pickup_at, agreement_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM c),
g AS (SELECT *, CASE WHEN date_diff('microsecond', pe, pickup_at) > 0
                     THEN date_diff('microsecond', pe, pickup_at) / 3600000000.0 END AS h FROM s)
SELECT vehicle_id, count(*) AS rentals, count(h) AS gaps, avg(h) AS mean_gap_hours,
       max(h) AS max_gap_hours
FROM g GROUP BY vehicle_id HAVING count(*) >= 2"""


def odometer_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals whose outgoing odometer is below the vehicle's last recorded
    incoming odometer (from the nearest earlier rental that has one)."""
    periods = current_agreements(Tables(spark, base_dir).agreements).select(
        "agreement_id", "vehicle_id", "pickup_at", "odometer_out_km", "odometer_in_km")
    last_reading = F.when(F.col("odometer_in_km").isNotNull(), F.struct(
        "pickup_at", "agreement_id", "odometer_in_km"))
    scanned = prior_max(periods, "vehicle_id", ["pickup_at", "agreement_id"],
                        last_reading, "_prev")
    return (scanned.filter(F.col("odometer_out_km") < F.col("_prev.odometer_in_km"))
            .select("agreement_id", "vehicle_id",
                    F.col("_prev.agreement_id").alias("previous_agreement_id"),
                    (F.col("odometer_out_km").cast("bigint")
                     - F.col("_prev.odometer_in_km").cast("bigint")).alias("gap_km")))


ODOMETER_CONTINUITY_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
s AS (SELECT agreement_id, vehicle_id, odometer_out_km,
        max(CASE WHEN odometer_in_km IS NOT NULL
                 THEN {'p': pickup_at, 'a': agreement_id, 'o': odometer_in_km} END)
          OVER (PARTITION BY vehicle_id ORDER BY pickup_at, agreement_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM current_agreements)
SELECT agreement_id, vehicle_id, prev.a AS previous_agreement_id,
       CAST(odometer_out_km AS BIGINT) - CAST(prev.o AS BIGINT) AS gap_km
FROM s WHERE odometer_out_km < prev.o"""


# --- utilization and availability --------------------------------------------

def fleet_utilization(spark: SparkSession, base_dir: str, start: str = "2024-01-01",
                      end: str = "2025-01-01") -> DataFrame:
    """Share of available vehicle-time on rent per class over [start, end).

    Capacity is each vehicle's time in service inside the period. Occupancy is
    the union of its rental periods clipped to the period and its service
    interval: after ordering by clipped start, a rental adds only the part after
    the latest clipped end of the vehicle's earlier rentals, so overlapping
    rentals count once. Sums run in exact microseconds.
    """
    t = Tables(spark, base_dir)
    p_start, p_end = to_ts(start), to_ts(end)
    fleet = t.fleet.select(
        "vehicle_id", "class_code",
        F.greatest(p_start, F.col("in_fleet_on").cast("timestamp_ntz")).alias("_svc_from"),
        F.least(p_end, F.coalesce(F.col("out_of_fleet_on").cast("timestamp_ntz"), p_end))
        .alias("_svc_to"))
    capacity_micros = F.greatest(F.lit(0), micros_between("_svc_from", "_svc_to"))
    capacity = fleet.groupBy("class_code").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum(capacity_micros), F.lit(0)).alias("_cap"))

    periods = (_current_periods(t.agreements)
               .filter((F.col("pickup_at") < p_end) & (F.col("end") > p_start))
               .join(fleet, "vehicle_id", "inner")
               .select("agreement_id", "vehicle_id", "class_code",
                       F.greatest("pickup_at", "_svc_from").alias("_from"),
                       F.least("end", "_svc_to").alias("_to"))
               .filter(F.col("_to") > F.col("_from")))
    scanned = prior_max(periods, "vehicle_id", ["_from", "_to", "agreement_id"],
                        F.col("_to"), "_prev_to")
    fresh_from = F.greatest("_from", F.coalesce("_prev_to", "_from"))
    added = F.greatest(F.lit(0), micros_between(fresh_from, F.col("_to")))
    occupied = scanned.groupBy("class_code").agg(F.sum(added).alias("_occ"))

    hours = F.lit(float(MICROS_PER_HOUR))
    return (capacity.join(occupied, "class_code", "left")
            .select("class_code", "vehicles",
                    (F.col("_cap") / hours).alias("capacity_hours"),
                    (F.coalesce("_occ", F.lit(0)) / hours).alias("occupied_hours"),
                    F.when(F.col("_cap") > 0, F.coalesce("_occ", F.lit(0)) / F.col("_cap"))
                    .alias("utilization")))


FLEET_UTILIZATION_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
f AS (SELECT vehicle_id, class_code,
        greatest(TIMESTAMP '2024-01-01', CAST(in_fleet_on AS TIMESTAMP)) AS sf,
        least(TIMESTAMP '2025-01-01', coalesce(CAST(out_of_fleet_on AS TIMESTAMP), TIMESTAMP '2025-01-01')) AS st
      FROM fleet),
cap AS (SELECT class_code, count(*) AS vehicles,
          sum(greatest(0, date_diff('microsecond', sf, st))) AS cap FROM f GROUP BY class_code),
p AS (SELECT c.agreement_id, c.vehicle_id, f.class_code,
        greatest(c.pickup_at, f.sf) AS a, least(coalesce(c.returned_at, c.due_back_at), f.st) AS b
      FROM current_agreements c JOIN f ON f.vehicle_id = c.vehicle_id),
q AS (SELECT *, max(b) OVER (PARTITION BY vehicle_id ORDER BY a, b, agreement_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pb FROM p WHERE b > a),
occ AS (SELECT class_code, sum(greatest(0, date_diff('microsecond', greatest(a, coalesce(pb, a)), b))) AS occ
        FROM q GROUP BY class_code)
SELECT cap.class_code, vehicles, cap / 3600000000.0 AS capacity_hours,
       coalesce(occ, 0) / 3600000000.0 AS occupied_hours,
       CASE WHEN cap > 0 THEN coalesce(occ, 0) / cap END AS utilization
FROM cap LEFT JOIN occ ON occ.class_code IS NOT DISTINCT FROM cap.class_code"""


def available_vehicles(spark: SparkSession, base_dir: str, start: str = "2025-06-01 10:00",
                       end: str = "2025-06-08 10:00", branch: int | None = None) -> DataFrame:
    """Fleet vehicles in service and free for the whole of [start, end)."""
    t = Tables(spark, base_dir)
    s, e = to_ts(start), to_ts(end)
    fleet = t.fleet.filter((F.col("in_fleet_on") <= F.to_date(s))
                           & (F.col("out_of_fleet_on").isNull()
                              | (F.col("out_of_fleet_on") > F.to_date(e))))
    if branch is not None:
        fleet = fleet.filter(F.col("home_branch_id") == F.lit(branch))
    busy = (_current_periods(t.agreements)
            .filter((F.col("pickup_at") < e) & (F.col("end") > s))
            .select("vehicle_id"))
    return (fleet.join(busy, "vehicle_id", "left_anti")
            .select("vehicle_id", "class_code", "home_branch_id"))


AVAILABLE_VEHICLES_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """
SELECT vehicle_id, class_code, home_branch_id FROM fleet f
WHERE in_fleet_on <= DATE '2025-06-01'
  AND (out_of_fleet_on IS NULL OR out_of_fleet_on > DATE '2025-06-08')
  AND NOT EXISTS (SELECT 1 FROM current_agreements c WHERE c.vehicle_id = f.vehicle_id
      AND c.pickup_at < TIMESTAMP '2025-06-08 10:00'
      AND coalesce(c.returned_at, c.due_back_at) > TIMESTAMP '2025-06-01 10:00')"""


# --- branch stock over time ----------------------------------------------------

def daily_running_count(spans: DataFrame, key: str, lo: Column, hi: Column,
                        out: str) -> DataFrame:
    """Per key and day in [lo, hi]: how many spans (``_a``..``_b`` inclusive days) cover it.

    Each span adds +1 on its first day and -1 after its last; the deltas are
    summed per (key, day) map-side and a running sum over each key's calendar
    gives the count, zero days included. Work after the first aggregation
    depends on keys x days, not on the number of spans.
    """
    spans = spans.select(key, F.greatest("_a", lo).alias("_a"), F.least("_b", hi).alias("_b")) \
        .filter(F.col("_a") <= F.col("_b"))
    deltas = (spans.select(key, F.explode(F.array(
        F.struct(F.col("_a").alias("day"), F.lit(1).alias("d")),
        F.struct(F.date_add("_b", 1).alias("day"), F.lit(-1).alias("d")))).alias("e"))
        .select(key, "e.day", "e.d")
        .filter(F.col("day") <= hi)
        .groupBy(key, "day").agg(F.sum("d").alias("_delta")))
    calendar = spans.select(key).distinct().select(key, F.explode(F.sequence(lo, hi)).alias("day"))
    running = (Window.partitionBy(key).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (calendar.join(deltas, [key, "day"], "left")
            .select(key, "day", F.coalesce(F.sum("_delta").over(running), F.lit(0))
                    .cast("bigint").alias(out)))


def branch_daily_on_rent(spark: SparkSession, base_dir: str, first: str = "2022-01-01",
                         last: str = "2025-12-31") -> DataFrame:
    """Vehicles on rent at 23:59:59 of each day, per pickup branch, zero days included.

    A rental counts on day D when pickup_at <= D 23:59:59 < end; its first and
    last such days are computed exactly, then ``daily_running_count`` sweeps
    the per-branch calendar.
    """
    t = Tables(spark, base_dir)
    day_end = F.expr("INTERVAL 86399 SECONDS")
    tick = F.expr("INTERVAL 1 MICROSECOND")
    periods = _current_periods(t.agreements, "pickup_branch_id")
    spans = periods.select(
        "pickup_branch_id",
        F.date_add(F.to_date(F.col("pickup_at") - day_end - tick), 1).alias("_a"),
        F.to_date(F.col("end") - day_end - tick).alias("_b"))
    counts = daily_running_count(spans, "pickup_branch_id", to_day(first), to_day(last), "on_rent")
    # Branches whose rentals all fall outside the period still get their zero days.
    branches = periods.select("pickup_branch_id").distinct()
    missing = (branches.join(counts.select("pickup_branch_id").distinct(), "pickup_branch_id",
                             "left_anti")
               .select("pickup_branch_id",
                       F.explode(F.sequence(to_day(first), to_day(last))).alias("day"),
                       F.lit(0).cast("bigint").alias("on_rent")))
    return counts.unionByName(missing)


def branch_capacity_alerts(spark: SparkSession, base_dir: str, first: str | None = None,
                           last: str | None = None, threshold: float = 0.9) -> DataFrame:
    """Days on which the vehicles on rent from a branch exceed ``threshold`` of the
    vehicles homed there and in service, for fleet rebalancing. Without ``first`` or
    ``last``, the days reach from the first pickup to the last end of a rental.

    Both daily series are built with ``daily_running_count``: vehicles homed at
    a branch are in service on days in [in_fleet_on, out_of_fleet_on).
    """
    t = Tables(spark, base_dir)
    if first is None or last is None:
        period = _current_periods(t.agreements).agg(
            F.to_date(F.min("pickup_at")).cast("string").alias("first"),
            F.to_date(F.max(F.greatest("pickup_at", "end"))).cast("string").alias("last")).first()
        first, last = first or period["first"], last or period["last"]
    lo, hi = to_day(first), to_day(last)
    stock_spans = t.fleet.select(
        F.col("home_branch_id").alias("pickup_branch_id"), F.col("in_fleet_on").alias("_a"),
        F.coalesce(F.date_sub("out_of_fleet_on", 1), hi).alias("_b"))
    stock = daily_running_count(stock_spans, "pickup_branch_id", lo, hi, "home_fleet")
    on_rent = branch_daily_on_rent(spark, base_dir, first, last)
    # A branch without vehicles of its own still sends out rentals.
    return (on_rent.join(stock, ["pickup_branch_id", "day"], "left")
            .withColumn("home_fleet", F.coalesce("home_fleet", F.lit(0).cast("bigint")))
            .filter(F.col("on_rent") > F.lit(threshold) * F.col("home_fleet"))
            .select("pickup_branch_id", "day", "on_rent", "home_fleet",
                    ratio(F.col("on_rent"), F.col("home_fleet")).alias("occupancy")))


BRANCH_DAILY_ON_RENT_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
br AS (SELECT DISTINCT pickup_branch_id FROM current_agreements)
SELECT br.pickup_branch_id, d.day,
  (SELECT count(*) FROM current_agreements c WHERE c.pickup_branch_id = br.pickup_branch_id
     AND c.pickup_at <= d.day + INTERVAL 86399 SECOND
     AND coalesce(c.returned_at, c.due_back_at) > d.day + INTERVAL 86399 SECOND) AS on_rent
FROM br CROSS JOIN days d"""


def peak_concurrent_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest number of simultaneous rentals per pickup branch and when first reached.

    A sweep over +1 (pickup) / -1 (end) events. Events at the same instant are
    netted first, so a return and a pickup at one instant never coincide. The
    running count is built in two levels: day totals per branch give each day's
    opening count, and the sweep then runs per (branch, day), so a very busy
    branch is spread over one task per day rather than one task overall.
    """
    periods = (_current_periods(Tables(spark, base_dir).agreements, "pickup_branch_id")
               .filter(F.col("end") > F.col("pickup_at")))
    events = (periods.select("pickup_branch_id", F.explode(F.array(
        F.struct(F.col("pickup_at").alias("ts"), F.lit(1).alias("d")),
        F.struct(F.col("end").alias("ts"), F.lit(-1).alias("d")))).alias("e"))
        .select("pickup_branch_id", "e.ts", "e.d")
        .groupBy("pickup_branch_id", "ts").agg(F.sum("d").alias("delta"))
        .withColumn("day", F.to_date("ts")))
    day_totals = events.groupBy("pickup_branch_id", "day").agg(F.sum("delta").alias("_day_net"))
    opening = day_totals.select(
        "pickup_branch_id", "day",
        F.coalesce(F.sum("_day_net").over(
            Window.partitionBy("pickup_branch_id").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_opening"))
    within_day = (Window.partitionBy("pickup_branch_id", "day").orderBy("ts")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = (events.withColumn("_in_day", F.sum("delta").over(within_day))
              .join(opening, ["pickup_branch_id", "day"], "inner")
              .withColumn("open_rentals", F.col("_opening") + F.col("_in_day")))
    best = F.max(F.struct(F.col("open_rentals"),
                          (-epoch_micros("ts")).alias("_neg"),
                          F.col("ts")))
    return (counts.groupBy("pickup_branch_id").agg(best.alias("_best"))
            .select("pickup_branch_id", F.col("_best.open_rentals").cast("bigint").alias("peak"),
                    F.col("_best.ts").alias("peak_at")))


PEAK_CONCURRENT_RENTALS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
p AS (SELECT pickup_branch_id, pickup_at AS a, coalesce(returned_at, due_back_at) AS b
      FROM current_agreements WHERE coalesce(returned_at, due_back_at) > pickup_at),
ev AS (SELECT pickup_branch_id, ts, sum(d) AS d FROM (
         SELECT pickup_branch_id, a AS ts, 1 AS d FROM p
         UNION ALL SELECT pickup_branch_id, b AS ts, -1 AS d FROM p) GROUP BY ALL),
r AS (SELECT *, sum(d) OVER (PARTITION BY pickup_branch_id ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM ev),
m AS (SELECT pickup_branch_id, max(n) AS peak FROM r GROUP BY ALL)
SELECT m.pickup_branch_id, CAST(m.peak AS BIGINT) AS peak, min(r.ts) AS peak_at
FROM m JOIN r ON r.pickup_branch_id = m.pickup_branch_id AND r.n = m.peak
GROUP BY m.pickup_branch_id, m.peak"""


def branch_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily departures and arrivals per branch with the running net stock change.

    Departures and arrivals are tagged and summed in one aggregation (no join);
    the running sum then runs over each branch's active days.
    """
    cur = current_agreements(Tables(spark, base_dir).agreements)
    out_rows = cur.select(F.col("pickup_branch_id").alias("branch_id"),
                          F.to_date("pickup_at").alias("day"),
                          F.lit(1).alias("o"), F.lit(0).alias("i"))
    in_rows = (cur.filter(F.col("returned_at").isNotNull())
               .select(F.coalesce("return_branch_id", "pickup_branch_id").alias("branch_id"),
                       F.to_date("returned_at").alias("day"),
                       F.lit(0).alias("o"), F.lit(1).alias("i")))
    daily = (out_rows.unionByName(in_rows).groupBy("branch_id", "day")
             .agg(F.sum("o").cast("bigint").alias("out_count"),
                  F.sum("i").cast("bigint").alias("in_count"))
             .withColumn("net", F.col("in_count") - F.col("out_count")))
    running = (Window.partitionBy("branch_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_net", F.sum("net").over(running).cast("bigint"))


BRANCH_NET_FLOW_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
m AS (SELECT pickup_branch_id AS branch_id, CAST(pickup_at AS DATE) AS day, 1 AS o, 0 AS i FROM current_agreements
      UNION ALL
      SELECT coalesce(return_branch_id, pickup_branch_id), CAST(returned_at AS DATE), 0, 1
      FROM current_agreements WHERE returned_at IS NOT NULL),
d AS (SELECT branch_id, day, CAST(sum(o) AS BIGINT) AS out_count, CAST(sum(i) AS BIGINT) AS in_count FROM m GROUP BY ALL)
SELECT *, in_count - out_count AS net,
  CAST(sum(in_count - out_count) OVER (PARTITION BY branch_id ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net
FROM d"""


def _one_way_closed(agreements: DataFrame) -> DataFrame:
    return (latest_versions(agreements)
            .filter((F.col("status") == "CLOSED") & F.col("return_branch_id").isNotNull()
                    & (F.col("return_branch_id") != F.col("pickup_branch_id"))))


def one_way_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed one-way rentals per (pickup branch, return branch) pair."""
    closed = _one_way_closed(Tables(spark, base_dir).agreements)
    return closed.groupBy("pickup_branch_id", "return_branch_id").agg(
        F.count(F.lit(1)).alias("rentals"))


ONE_WAY_FLOWS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """
SELECT pickup_branch_id, return_branch_id, count(*) AS rentals FROM latest
WHERE status = 'CLOSED' AND return_branch_id IS NOT NULL AND return_branch_id <> pickup_branch_id
GROUP BY ALL"""


def approx_top_routes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent one-way routes.

    Route counts are combined map-side (partial aggregation), so the shuffle
    carries at most one row per route and task, and the number of routes is
    bounded by branches squared; the top ``k`` is then taken with a bounded
    per-task heap. The counts are therefore exact, well inside any
    approximation allowance.
    """
    return (one_way_flows(spark, base_dir)
            .orderBy(F.col("rentals").desc(), "pickup_branch_id", "return_branch_id")
            .limit(k))


def fleet_drift_stationary(spark: SparkSession, base_dir: str, tol: float = 1e-10,
                           max_steps: int = 1_000_000) -> DataFrame:
    """Long-run share of the fleet at each branch under the observed movements.

    Transition counts (pickup branch -> return branch) are aggregated by Spark
    from all closed rentals. The resulting matrix has one row and column per
    branch, so its size is bounded by the branch list, not by the rental
    volume; the power iteration (repeated application from equal shares until
    the largest change is below ``tol``) runs on it in one pandas task.
    """
    closed = (latest_versions(Tables(spark, base_dir).agreements)
              .filter(F.col("status") == "CLOSED")
              .select(F.col("pickup_branch_id").alias("src"),
                      F.coalesce("return_branch_id", "pickup_branch_id").alias("dst")))
    moves = closed.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))

    def stationary(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        nodes = np.unique(np.concatenate([pdf["src"].to_numpy(), pdf["dst"].to_numpy()]))
        index = {b: i for i, b in enumerate(nodes)}
        size = len(nodes)
        counts = np.zeros((size, size))
        for s, d, n in zip(pdf["src"], pdf["dst"], pdf["n"]):
            counts[index[s], index[d]] += n
        out_total = counts.sum(axis=1)
        trans = np.zeros((size, size))
        has_out = out_total > 0
        trans[has_out] = counts[has_out] / out_total[has_out, None]
        trans[~has_out, np.flatnonzero(~has_out)] = 1.0
        share = np.full(size, 1.0 / size)
        for _ in range(max_steps):
            nxt = share @ trans
            done = np.max(np.abs(nxt - share)) < tol
            share = nxt
            if done:
                break
        else:
            raise RuntimeError(f"shares did not settle within {max_steps} steps")
        return pd.DataFrame({"branch_id": nodes.astype("int64"), "share": share})

    return (moves.withColumn("_all", F.lit(0)).groupBy("_all")
            .applyInPandas(lambda pdf: stationary(pdf), "branch_id long, share double"))


# --- vehicle figures ----------------------------------------------------------

def mileage_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kilometres driven per vehicle class and pickup month, and km per rental day."""
    t = Tables(spark, base_dir)
    priced = (priced_rentals(t.agreements)
              .filter(F.col("odometer_in_km").isNotNull()
                      & (F.col("odometer_in_km") >= F.col("odometer_out_km"))))
    rows = (priced.join(t.fleet.select("vehicle_id", "class_code"), "vehicle_id", "left")
            .select("class_code", F.trunc(F.to_date("pickup_at"), "month").alias("month"),
                    (F.col("odometer_in_km") - F.col("odometer_out_km")).cast("bigint").alias("km"),
                    "rental_days"))
    agg = rows.groupBy("class_code", "month").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("km").alias("total_km"),
        F.sum("rental_days").alias("_days"))
    return agg.select("class_code", "month", "rentals", "total_km",
                      ratio(F.col("total_km"), F.col("_days")).alias("km_per_day"))


MILEAGE_BY_CLASS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """
SELECT f.class_code, CAST(date_trunc('month', p.pickup_at) AS DATE) AS month, count(*) AS rentals,
       CAST(sum(p.odometer_in_km - p.odometer_out_km) AS BIGINT) AS total_km,
       sum(p.odometer_in_km - p.odometer_out_km) / sum(p.rental_days) AS km_per_day
FROM priced p LEFT JOIN fleet f ON f.vehicle_id = p.vehicle_id
WHERE p.odometer_in_km IS NOT NULL AND p.odometer_in_km >= p.odometer_out_km
GROUP BY ALL"""


def completed_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end`` (dates)."""
    months = ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start))
    return months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end`` (dates), as in an age."""
    years = F.year(end) - F.year(start)
    before_birthday = ((F.month(end) < F.month(start))
                       | ((F.month(end) == F.month(start))
                          & (F.dayofmonth(end) < F.dayofmonth(start))))
    return years - F.when(before_birthday, 1).otherwise(0)


def fleet_age_profile(spark: SparkSession, base_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Vehicles in service per class and age band at ``as_of``."""
    day = to_day(as_of)
    fleet = Tables(spark, base_dir).fleet.filter(
        (F.col("in_fleet_on") <= day)
        & (F.col("out_of_fleet_on").isNull() | (F.col("out_of_fleet_on") > day)))
    age = completed_months(F.col("in_fleet_on"), day)
    band = (F.when(age < 12, "0-11").when(age < 24, "12-23").when(age < 36, "24-35")
            .otherwise("36+"))
    return (fleet.withColumn("band", band).groupBy("class_code", "band")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.avg(F.col("list_price").cast("double")).alias("mean_list_price")))


FLEET_AGE_PROFILE_SQL = """
WITH a AS (SELECT class_code, list_price,
    (year(DATE '2025-06-30') - year(in_fleet_on)) * 12 + month(DATE '2025-06-30') - month(in_fleet_on)
    - CASE WHEN day(DATE '2025-06-30') < day(in_fleet_on) THEN 1 ELSE 0 END AS age
  FROM fleet WHERE in_fleet_on <= DATE '2025-06-30'
    AND (out_of_fleet_on IS NULL OR out_of_fleet_on > DATE '2025-06-30'))
SELECT class_code, CASE WHEN age < 12 THEN '0-11' WHEN age < 24 THEN '12-23'
                        WHEN age < 36 THEN '24-35' ELSE '36+' END AS band,
       count(*) AS vehicles, avg(CAST(list_price AS DOUBLE)) AS mean_list_price
FROM a GROUP BY ALL"""


def vehicle_lifecycle(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01",
                      max_km: int = 60000, max_age_days: int = 1095) -> DataFrame:
    """Per vehicle: age, last odometer reading, rentals, revenue and a disposal flag."""
    t = Tables(spark, base_dir)
    earnings = priced_rentals(t.agreements).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_rentals"), F.sum("net").alias("_revenue"))
    readings = current_agreements(t.agreements).groupBy("vehicle_id").agg(
        F.max("odometer_in_km").alias("_odo"))
    age_days = F.datediff(to_day(as_of), F.col("in_fleet_on"))
    last_km = F.coalesce(F.col("_odo"), F.col("odometer_at_entry_km")).cast("bigint")
    rows = (t.fleet.join(earnings, "vehicle_id", "left").join(readings, "vehicle_id", "left")
            .select("vehicle_id", "class_code", age_days.cast("int").alias("age_days"),
                    last_km.alias("last_odometer_km"),
                    F.coalesce("_rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("_revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                    "out_of_fleet_on"))
    dispose = (F.col("out_of_fleet_on").isNull()
               & ((F.col("last_odometer_km") >= max_km) | (F.col("age_days") >= max_age_days)))
    return rows.withColumn("dispose", F.coalesce(dispose, F.lit(False))).drop("out_of_fleet_on")


VEHICLE_LIFECYCLE_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
e AS (SELECT vehicle_id, count(*) AS n, sum(net) AS rev FROM priced GROUP BY ALL),
o AS (SELECT vehicle_id, max(odometer_in_km) AS odo FROM current_agreements GROUP BY ALL),
r AS (SELECT f.vehicle_id, f.class_code, CAST(date_diff('day', f.in_fleet_on, DATE '2026-01-01') AS INTEGER) AS age_days,
        CAST(coalesce(o.odo, f.odometer_at_entry_km) AS BIGINT) AS last_odometer_km,
        CAST(coalesce(e.n, 0) AS BIGINT) AS rentals, CAST(coalesce(e.rev, 0) AS DECIMAL(18,2)) AS revenue,
        f.out_of_fleet_on
      FROM fleet f LEFT JOIN e ON e.vehicle_id = f.vehicle_id LEFT JOIN o ON o.vehicle_id = f.vehicle_id)
SELECT vehicle_id, class_code, age_days, last_odometer_km, rentals, revenue,
       coalesce(out_of_fleet_on IS NULL AND (last_odometer_km >= 60000 OR age_days >= 1095), false) AS dispose
FROM r"""


def upgrade_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the handed-over vehicle's class differs from the booked class."""
    t = Tables(spark, base_dir)
    ranks = t.car_classes.select("class_code", "class_rank")
    pairs = (current_agreements(t.agreements).select("reservation_id", "vehicle_id")
             .join(t.reservations.select("reservation_id", "class_code"), "reservation_id")
             .join(t.fleet.select("vehicle_id", F.col("class_code").alias("_given")),
                   "vehicle_id", "left")
             .join(ranks.withColumnRenamed("class_rank", "_booked_rank"), "class_code", "left")
             .join(ranks.select(F.col("class_code").alias("_given"),
                                F.col("class_rank").alias("_given_rank")), "_given", "left"))
    given, booked = F.col("_given_rank"), F.col("_booked_rank")
    return pairs.groupBy("class_code").agg(
        F.count(F.lit(1)).alias("fulfilled"),
        F.count_if(given == booked).alias("same"),
        F.count_if(given > booked).alias("upgrades"),
        F.count_if(given < booked).alias("downgrades"))


UPGRADE_RATE_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
p AS (SELECT r.class_code, bc.class_rank AS br, gc.class_rank AS gr
      FROM current_agreements c JOIN reservations r ON r.reservation_id = c.reservation_id
      LEFT JOIN fleet f ON f.vehicle_id = c.vehicle_id
      LEFT JOIN car_classes bc ON bc.class_code = r.class_code
      LEFT JOIN car_classes gc ON gc.class_code = f.class_code)
SELECT class_code, count(*) AS fulfilled, count(*) FILTER (WHERE gr = br) AS same,
       count(*) FILTER (WHERE gr > br) AS upgrades, count(*) FILTER (WHERE gr < br) AS downgrades
FROM p GROUP BY class_code"""


# --- returns --------------------------------------------------------------------

def late_returns(spark: SparkSession, base_dir: str, grace_minutes: int = 59) -> DataFrame:
    """Completed rentals returned after the grace period, with the late fee owed.

    Lateness is rounded up to whole hours; over three hours costs a full day's
    rate, otherwise a quarter of the daily rate per hour.
    """
    closed = (latest_versions(Tables(spark, base_dir).agreements)
              .filter((F.col("status") == "CLOSED") & F.col("returned_at").isNotNull()))
    return (closed.withColumn("late_hours", late_hours(grace_minutes)).filter("late_hours is not null")
            .select("agreement_id", "pickup_branch_id", "late_hours", late_fee(F.col("late_hours")).alias("late_fee")))


LATE_RETURNS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
l AS (SELECT agreement_id, pickup_branch_id, daily_rate,
        CAST((date_diff('microsecond', due_back_at, returned_at) + 3599999999) // 3600000000 AS BIGINT) AS late_hours
      FROM latest WHERE status = 'CLOSED' AND returned_at IS NOT NULL
        AND date_diff('microsecond', due_back_at, returned_at) > 3540000000)
SELECT agreement_id, pickup_branch_id, late_hours,
  CAST(CASE WHEN late_hours > 3 THEN daily_rate
            ELSE round(CAST(late_hours AS DECIMAL(20,0)) * daily_rate * 0.25, 2) END AS DECIMAL(18,2)) AS late_fee
FROM l"""


def overdue_open_agreements(spark: SparkSession, base_dir: str,
                            as_of: str = "2026-01-01 00:00") -> DataFrame:
    """Rentals still open at ``as_of`` whose vehicle is past its due time."""
    t = Tables(spark, base_dir)
    cut = to_ts(as_of)
    known = latest_versions(t.agreements.filter(F.col("updated_at") <= cut))
    overdue = known.filter((F.col("status") == "OPEN") & (F.col("pickup_at") <= cut)
                           & (F.col("due_back_at") < cut))
    emails = t.renters.select("renter_id", F.lower(F.trim("email")).alias("email"))
    hours = F.floor(micros_between(F.col("due_back_at"), cut) / F.lit(MICROS_PER_HOUR))
    return (overdue.join(emails, "renter_id", "left")
            .select("agreement_id", "vehicle_id", "renter_id", "email",
                    hours.cast("bigint").alias("hours_overdue")))


OVERDUE_OPEN_AGREEMENTS_SQL = """
WITH k AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY agreement_id
        ORDER BY updated_at DESC, exported_at DESC) AS _rn
    FROM agreements WHERE updated_at <= TIMESTAMP '2026-01-01 00:00') WHERE _rn = 1)
SELECT k.agreement_id, k.vehicle_id, k.renter_id, lower(trim(r.email)) AS email,
  CAST(date_diff('microsecond', k.due_back_at, TIMESTAMP '2026-01-01') // 3600000000 AS BIGINT) AS hours_overdue
FROM k LEFT JOIN renters r ON r.renter_id = k.renter_id
WHERE k.status = 'OPEN' AND k.pickup_at <= TIMESTAMP '2026-01-01' AND k.due_back_at < TIMESTAMP '2026-01-01'"""


def extras_attach_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of completed rentals taking each optional extra, per vehicle class."""
    t = Tables(spark, base_dir)
    rentals = (priced_rentals(t.agreements).select("vehicle_id", "extras")
               .join(t.fleet.select("vehicle_id", "class_code"), "vehicle_id", "left"))
    per_class = rentals.groupBy("class_code").agg(F.count(F.lit(1)).alias("rentals"))
    taken = (rentals.select("class_code", F.explode(F.array_distinct("extras")).alias("extra"))
             .filter(F.col("extra").isNotNull())
             .groupBy("class_code", "extra").agg(F.count(F.lit(1)).alias("with_extra")))
    return (taken.join(per_class, taken["class_code"].eqNullSafe(per_class["class_code"]))
            .select(taken["class_code"], "extra", "rentals", "with_extra",
                    ratio(F.col("with_extra"), F.col("rentals")).alias("attach_rate")))


EXTRAS_ATTACH_RATE_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
r AS (SELECT p.agreement_id, p.extras, f.class_code FROM priced p LEFT JOIN fleet f ON f.vehicle_id = p.vehicle_id),
c AS (SELECT class_code, count(*) AS rentals FROM r GROUP BY ALL),
x AS (SELECT class_code, extra, count(DISTINCT agreement_id) AS with_extra
      FROM (SELECT class_code, agreement_id, unnest(extras) AS extra FROM r) WHERE extra IS NOT NULL GROUP BY ALL)
SELECT x.class_code, x.extra, c.rentals, x.with_extra, x.with_extra / c.rentals AS attach_rate
FROM x JOIN c ON c.class_code IS NOT DISTINCT FROM x.class_code"""


def young_driver_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals to drivers under the class's minimum age, or with a licence
    held for less than a year, at pickup."""
    t = Tables(spark, base_dir)
    rows = (current_agreements(t.agreements).select("agreement_id", "renter_id", "vehicle_id",
                                                   F.to_date("pickup_at").alias("_day"))
            .join(t.renters.select("renter_id", "birth_date", "license_issued_on"),
                  "renter_id", "left")
            .join(t.fleet.select("vehicle_id", "class_code"), "vehicle_id", "left")
            .join(t.car_classes.select("class_code", "min_driver_age"), "class_code", "left"))
    age = completed_years(F.col("birth_date"), F.col("_day"))
    reason = (F.when(F.col("age") < F.col("min_driver_age"), "UNDER_AGE")
              .when(F.col("_day") < F.add_months("license_issued_on", 12), "NEW_LICENSE"))
    return (rows.withColumn("age", age.cast("int")).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("agreement_id", "renter_id", "age",
                    F.col("min_driver_age").cast("int"), "reason"))


YOUNG_DRIVER_RENTALS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
r AS (SELECT c.agreement_id, c.renter_id, CAST(c.pickup_at AS DATE) AS d, rn.birth_date, rn.license_issued_on,
        cc.min_driver_age
      FROM current_agreements c LEFT JOIN renters rn ON rn.renter_id = c.renter_id
      LEFT JOIN fleet f ON f.vehicle_id = c.vehicle_id
      LEFT JOIN car_classes cc ON cc.class_code = f.class_code),
a AS (SELECT *, CAST(year(d) - year(birth_date)
        - CASE WHEN month(d) < month(birth_date) OR (month(d) = month(birth_date) AND day(d) < day(birth_date))
               THEN 1 ELSE 0 END AS INTEGER) AS age FROM r),
f AS (SELECT *, CASE WHEN age < min_driver_age THEN 'UNDER_AGE'
                     WHEN d < CAST(license_issued_on + INTERVAL 1 YEAR AS DATE) THEN 'NEW_LICENSE' END AS reason FROM a)
SELECT agreement_id, renter_id, age, CAST(min_driver_age AS INTEGER) AS min_driver_age, reason FROM f
WHERE reason IS NOT NULL"""


BRANCH_CAPACITY_ALERTS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
period AS (SELECT CAST(min(pickup_at) AS DATE) AS lo, CAST(max(coalesce(returned_at, due_back_at)) AS DATE) AS hi FROM current_agreements),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM period),
br AS (SELECT DISTINCT pickup_branch_id FROM current_agreements),
r AS (SELECT br.pickup_branch_id, d.day,
  (SELECT count(*) FROM current_agreements c WHERE c.pickup_branch_id = br.pickup_branch_id
     AND c.pickup_at <= d.day + INTERVAL 86399 SECOND
     AND coalesce(c.returned_at, c.due_back_at) > d.day + INTERVAL 86399 SECOND) AS on_rent
  FROM br CROSS JOIN days d),
s AS (SELECT b.pickup_branch_id, d.day,
  (SELECT count(*) FROM fleet f WHERE f.home_branch_id = b.pickup_branch_id AND f.in_fleet_on <= d.day
     AND (f.out_of_fleet_on IS NULL OR f.out_of_fleet_on > d.day)) AS home_fleet
  FROM (SELECT DISTINCT home_branch_id AS pickup_branch_id FROM fleet) b CROSS JOIN days d)
SELECT r.pickup_branch_id, r.day, r.on_rent, coalesce(s.home_fleet, 0) AS home_fleet,
  r.on_rent / nullif(s.home_fleet, 0) AS occupancy
FROM r LEFT JOIN s ON s.pickup_branch_id = r.pickup_branch_id AND s.day = r.day
WHERE r.on_rent > 0.9 * coalesce(s.home_fleet, 0)"""


APPROX_TOP_ROUTES_SQL = ONE_WAY_FLOWS_SQL + """
ORDER BY rentals DESC, pickup_branch_id, return_branch_id LIMIT 20"""
