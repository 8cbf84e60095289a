"""Data-quality jobs over the rental tables: required values, keys, references,
row rules, overlapping periods, version history and export lateness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import micros_between, minutes_between, month_start, to_day
from fleetlens.operators.constraints import (ForeignKey, Rule, broken_rules, count_broken,
                                             key_text, null_columns, repeated_keys)
from fleetlens.operators.intervals import prior_max
from fleetlens.operators.quantiles import lower_quantiles
from fleetlens.operators.versions import current_agreements, rental_end
from fleetlens.plans.fleet import vehicle_double_bookings
from fleetlens.sources.tables import TABLE_KEYS, Tables

# Columns every agreement row must hold, and those a CLOSED agreement must hold too.
AGREEMENT_REQUIRED = ["agreement_id", "renter_id", "vehicle_id", "pickup_branch_id",
                      "pickup_at", "due_back_at", "daily_rate", "discount_rate", "tax_rate",
                      "status", "updated_at"]
AGREEMENT_REQUIRED_WHEN_CLOSED = ["returned_at", "return_branch_id", "odometer_in_km"]

# Reference relations: child table.column -> parent table.column.
FOREIGN_KEYS = [
    ForeignKey("fleet", "home_branch_id", "rental_branches", "branch_id"),
    ForeignKey("rate_cards", "branch_id", "rental_branches", "branch_id"),
    ForeignKey("reservations", "pickup_branch_id", "rental_branches", "branch_id"),
    ForeignKey("reservations", "return_branch_id", "rental_branches", "branch_id"),
    ForeignKey("agreements", "pickup_branch_id", "rental_branches", "branch_id"),
    ForeignKey("agreements", "return_branch_id", "rental_branches", "branch_id"),
    ForeignKey("fleet", "class_code", "car_classes", "class_code"),
    ForeignKey("rate_cards", "class_code", "car_classes", "class_code"),
    ForeignKey("reservations", "class_code", "car_classes", "class_code"),
    ForeignKey("reservations", "renter_id", "renters", "renter_id"),
    ForeignKey("agreements", "renter_id", "renters", "renter_id"),
    ForeignKey("payments", "renter_id", "renters", "renter_id"),
    ForeignKey("agreements", "vehicle_id", "fleet", "vehicle_id"),
    ForeignKey("damage_reports", "vehicle_id", "fleet", "vehicle_id"),
    ForeignKey("agreements", "reservation_id", "reservations", "reservation_id"),
    ForeignKey("payments", "reservation_id", "reservations", "reservation_id"),
    ForeignKey("payments", "agreement_id", "agreements", "agreement_id"),
    ForeignKey("damage_reports", "agreement_id", "agreements", "agreement_id"),
]


def business_rules() -> list[Rule]:
    """Row-level rules of agreements and reservations."""
    c = F.col
    return [
        Rule("agreements", "return_after_pickup", c("returned_at") > c("pickup_at")),
        Rule("agreements", "due_after_pickup", c("due_back_at") > c("pickup_at")),
        Rule("agreements", "odometer_forward", c("odometer_in_km") >= c("odometer_out_km")),
        Rule("agreements", "rate_positive", c("daily_rate") > 0),
        Rule("agreements", "discount_range", (c("discount_rate") >= 0) & (c("discount_rate") < 1)),
        Rule("agreements", "tax_range", (c("tax_rate") >= 0) & (c("tax_rate") < 1)),
        Rule("agreements", "fuel_range", c("fuel_out_pct").between(0, 100)
             & c("fuel_in_pct").between(0, 100)),
        Rule("reservations", "return_due_after_pickup", c("return_due_at") > c("pickup_due_at")),
        Rule("reservations", "booked_before_pickup", c("booked_at") <= c("pickup_due_at")),
    ]


RULE_KEYS = {"agreements": "agreement_id", "reservations": "reservation_id"}


def _closed() -> F.Column:
    return F.col("status") == "CLOSED"


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement rows missing a required value, naming the empty columns."""
    agreements = Tables(spark, base_dir).agreements
    missing = null_columns(AGREEMENT_REQUIRED,
                           {c: _closed() for c in AGREEMENT_REQUIRED_WHEN_CLOSED})
    return (agreements.select("agreement_id", "updated_at", "status",
                              missing.alias("null_columns"))
            .filter(F.size("null_columns") > 0))


CHECK_NOT_NULL_SQL = """
WITH n AS (SELECT agreement_id, updated_at, status, list_filter([
  CASE WHEN agreement_id IS NULL THEN 'agreement_id' END,
  CASE WHEN renter_id IS NULL THEN 'renter_id' END,
  CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
  CASE WHEN pickup_branch_id IS NULL THEN 'pickup_branch_id' END,
  CASE WHEN pickup_at IS NULL THEN 'pickup_at' END,
  CASE WHEN due_back_at IS NULL THEN 'due_back_at' END,
  CASE WHEN daily_rate IS NULL THEN 'daily_rate' END,
  CASE WHEN discount_rate IS NULL THEN 'discount_rate' END,
  CASE WHEN tax_rate IS NULL THEN 'tax_rate' END,
  CASE WHEN status IS NULL THEN 'status' END,
  CASE WHEN updated_at IS NULL THEN 'updated_at' END,
  CASE WHEN status = 'CLOSED' AND returned_at IS NULL THEN 'returned_at' END,
  CASE WHEN status = 'CLOSED' AND return_branch_id IS NULL THEN 'return_branch_id' END,
  CASE WHEN status = 'CLOSED' AND odometer_in_km IS NULL THEN 'odometer_in_km' END],
  lambda x: x IS NOT NULL) AS null_columns FROM agreements)
SELECT * FROM n WHERE len(null_columns) > 0"""


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values held by two or more rows, per table and declared key."""
    t = Tables(spark, base_dir)
    parts = []
    for table, cols in TABLE_KEYS.items():
        df = getattr(t, table)
        reps = repeated_keys(df.select(*cols), cols)
        parts.append(reps.select(F.lit(table).alias("table_name"),
                                 key_text(df.select(*cols), cols).alias("key_value"),
                                 "row_count"))
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, "
    + ("concat_ws('|', coalesce(CAST(agreement_id AS VARCHAR), ''), "
       "coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), ''))"
       if table == "agreements" else f"coalesce(CAST({cols[0]} AS VARCHAR), '')")
    + f" AS key_value, count(*) AS row_count FROM {table} GROUP BY "
    + ", ".join(cols) + " HAVING count(*) > 1"
    for table, cols in TABLE_KEYS.items())


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child values pointing at no parent row, per relation.

    Each child table is read once for all its references, reduced to (relation, value,
    count) map-side, and all relations meet their parents' keys in a single join.
    """
    t = Tables(spark, base_dir)
    label = lambda table, column: F.lit(f"{table}.{column}")
    children, keys = [], []
    for table in sorted({fk.child_table for fk in FOREIGN_KEYS}):
        references = F.array(*[F.struct(label(table, fk.child_column).alias("child"), label(fk.parent_table, fk.parent_column).alias("parent"),
                                        F.col(fk.child_column).cast("string").alias("orphan_value"))
                               for fk in FOREIGN_KEYS if fk.child_table == table])
        children.append(getattr(t, table).select(F.inline(references)).filter("orphan_value is not null"))
    for table, column in sorted({(fk.parent_table, fk.parent_column) for fk in FOREIGN_KEYS}):
        keys.append(getattr(t, table).select(label(table, column).alias("parent"), F.col(column).cast("string").alias("orphan_value")))
    counted = reduce(DataFrame.unionByName, children).groupBy("child", "parent", "orphan_value").agg(F.count(F.lit(1)).alias("row_count"))
    # An outer join, as Spark would push an anti-join into each child table's part and
    # read all parents once for every child.
    known = reduce(DataFrame.unionByName, keys).distinct().withColumn("_known", F.lit(True))
    return (counted.join(known, ["parent", "orphan_value"], "left").filter(F.col("_known").isNull())
            .select("child", "parent", "orphan_value", "row_count"))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child_table}.{fk.child_column}' AS child, "
    f"'{fk.parent_table}.{fk.parent_column}' AS parent, "
    f"CAST(c.{fk.child_column} AS VARCHAR) AS orphan_value, count(*) AS row_count "
    f"FROM {fk.child_table} c WHERE c.{fk.child_column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column}) "
    f"GROUP BY c.{fk.child_column}"
    for fk in FOREIGN_KEYS)


def check_business_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per input row and broken rule; repeated rows each appear."""
    t = Tables(spark, base_dir)
    rules = business_rules()
    parts = []
    for table, key in RULE_KEYS.items():
        mine = [r for r in rules if r.table == table]
        parts.append(getattr(t, table)
                     .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                             F.explode(broken_rules(getattr(t, table), mine)).alias("rule_name")))
    return reduce(DataFrame.unionByName, parts)


CHECK_BUSINESS_RULES_SQL = """
SELECT 'agreements' AS table_name, agreement_id AS row_key, rule_name FROM (
  SELECT agreement_id, unnest(list_filter([
    CASE WHEN NOT (returned_at > pickup_at) THEN 'return_after_pickup' END,
    CASE WHEN NOT (due_back_at > pickup_at) THEN 'due_after_pickup' END,
    CASE WHEN NOT (odometer_in_km >= odometer_out_km) THEN 'odometer_forward' END,
    CASE WHEN NOT (daily_rate > 0) THEN 'rate_positive' END,
    CASE WHEN NOT (discount_rate >= 0 AND discount_rate < 1) THEN 'discount_range' END,
    CASE WHEN NOT (tax_rate >= 0 AND tax_rate < 1) THEN 'tax_range' END,
    CASE WHEN NOT (fuel_out_pct BETWEEN 0 AND 100 AND fuel_in_pct BETWEEN 0 AND 100) THEN 'fuel_range' END
  ], lambda x: x IS NOT NULL)) AS rule_name FROM agreements)
UNION ALL
SELECT 'reservations', reservation_id, rule_name FROM (
  SELECT reservation_id, unnest(list_filter([
    CASE WHEN NOT (return_due_at > pickup_due_at) THEN 'return_due_after_pickup' END,
    CASE WHEN NOT (booked_at <= pickup_due_at) THEN 'booked_before_pickup' END
  ], lambda x: x IS NOT NULL)) AS rule_name FROM reservations)"""


def _report_rows(one_row: DataFrame, entries: list[tuple[str, str, str, F.Column]]) -> DataFrame:
    """Unpack (table, constraint, kind, count) entries evaluated on a one-row frame."""
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                        F.lit(kind).alias("kind"),
                        F.coalesce(count, F.lit(0)).cast("bigint").alias("violating_rows"))
               for table, name, kind, count in entries]
    return one_row.select(F.inline(F.array(*structs)))


def constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared constraint with its count of violating rows, passes included.

    Six plans in all: one aggregation each for the agreement not-null and rule
    counts and the reservation rule counts, the key and reference violations
    summed from their check queries, and the overlap count.
    """
    t = Tables(spark, base_dir)
    rules = business_rules()
    required = [(c, F.col(c).isNull()) for c in AGREEMENT_REQUIRED] + \
        [(c, _closed() & F.col(c).isNull()) for c in AGREEMENT_REQUIRED_WHEN_CLOSED]
    agreement_counts = t.agreements.agg(
        *[F.count_if(cond).alias(f"not_null_{c}") for c, cond in required],
        *count_broken([r for r in rules if r.table == "agreements"]))
    parts = [_report_rows(agreement_counts,
                          [("agreements", f"not_null_{c}", "NOT_NULL", F.col(f"not_null_{c}"))
                           for c, _ in required]
                          + [("agreements", r.name, "CHECK", F.col(r.name))
                             for r in rules if r.table == "agreements"])]
    res_rules = [r for r in rules if r.table == "reservations"]
    parts.append(_report_rows(t.reservations.agg(*count_broken(res_rules)),
                              [("reservations", r.name, "CHECK", F.col(r.name)) for r in res_rules]))
    unique = check_unique_keys(spark, base_dir).agg(
        *[F.sum(F.when(F.col("table_name") == table, F.col("row_count"))).alias(table)
          for table in TABLE_KEYS])
    parts.append(_report_rows(unique, [(table, f"unique_{table}", "UNIQUE", F.col(table))
                                       for table in TABLE_KEYS]))
    refs = check_foreign_keys(spark, base_dir).agg(
        *[F.sum(F.when(F.col("child") == f"{fk.child_table}.{fk.child_column}",
                       F.col("row_count"))).alias(fk.name) for fk in FOREIGN_KEYS])
    parts.append(_report_rows(refs, [(fk.child_table, fk.name, "FOREIGN_KEY", F.col(fk.name))
                                     for fk in FOREIGN_KEYS]))
    overlaps = vehicle_double_bookings(spark, base_dir).agg(F.count(F.lit(1)).alias("n"))
    parts.append(_report_rows(overlaps, [("agreements", "no_overlap", "NO_OVERLAP", F.col("n"))]))
    return reduce(DataFrame.unionByName, parts)


# --- overlapping periods ---------------------------------------------------------

def rate_card_overlaps(spark: SparkSession, base_dir: str,
                       open_end: str = "2026-01-01") -> DataFrame:
    """Pairs of rate cards of one branch and class whose validity days overlap.

    A bucketed range join: each card is listed once per calendar month its
    validity touches, cards meet only within (branch, class, month), and a pair
    is kept only in the month where its overlap starts, so each pair is emitted
    once and candidate pairs are limited to cards valid in the same month.
    Days count up to ``open_end`` for open cards, so an overlap that starts later
    is listed with 0 days.
    """
    end_cap = to_day(open_end)
    cards = Tables(spark, base_dir).rate_cards.select(
        "rate_card_id", "branch_id", "class_code", "valid_from",
        # An open card is listed up to the last start of any card it could meet.
        F.coalesce("valid_to", F.max("valid_from").over(
            Window.partitionBy("branch_id", "class_code"))).alias("_to"),
        "valid_to")
    months = F.explode(F.sequence(F.trunc("valid_from", "month"), F.trunc("_to", "month"),
                                  F.expr("INTERVAL 1 MONTH")))
    # A card that ends before it starts is valid on no day.
    spread = cards.filter("valid_from <= _to").select("*", months.alias("_month"))
    a = spread.alias("a")
    b = spread.alias("b")
    start = F.greatest(F.col("a.valid_from"), F.col("b.valid_from"))
    joined = a.join(b, (F.col("a.branch_id") == F.col("b.branch_id"))
                    & (F.col("a.class_code") == F.col("b.class_code"))
                    & (F.col("a._month") == F.col("b._month"))
                    & (F.col("a.rate_card_id") < F.col("b.rate_card_id")))
    a_to_open = F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("date"))
    b_to_open = F.coalesce(F.col("b.valid_to"), F.lit("9999-12-31").cast("date"))
    conflict = ((F.col("a.valid_from") <= b_to_open) & (F.col("b.valid_from") <= a_to_open)
                & (F.trunc(start, "month") == F.col("a._month")))
    overlap_end = F.least(F.coalesce(F.col("a.valid_to"), end_cap),
                          F.coalesce(F.col("b.valid_to"), end_cap))
    return (joined.filter(conflict)
            .select(F.col("a.rate_card_id").alias("first_card_id"),
                    F.col("b.rate_card_id").alias("second_card_id"),
                    F.col("a.branch_id").alias("branch_id"),
                    F.col("a.class_code").alias("class_code"),
                    F.greatest(F.lit(0), F.datediff(overlap_end, start) + 1)
                    .cast("int").alias("overlap_days")))


RATE_CARD_OVERLAPS_SQL = """
SELECT a.rate_card_id AS first_card_id, b.rate_card_id AS second_card_id, a.branch_id, a.class_code,
  CAST(greatest(0, date_diff('day', greatest(a.valid_from, b.valid_from),
        least(coalesce(a.valid_to, DATE '2026-01-01'), coalesce(b.valid_to, DATE '2026-01-01'))) + 1) AS INTEGER) AS overlap_days
FROM rate_cards a JOIN rate_cards b ON a.branch_id = b.branch_id AND a.class_code = b.class_code
  AND a.rate_card_id < b.rate_card_id
  AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31')
  AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
WHERE a.valid_from <= coalesce(a.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(b.valid_to, DATE '9999-12-31')"""


def by_week(periods: DataFrame) -> DataFrame:
    """Each row once per week that its period from ``pickup_at`` up to ``end`` touches."""
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    weeks = F.sequence(F.trunc("pickup_at", "week"), F.trunc(last_day, "week"), F.expr("INTERVAL 7 DAYS"))
    return periods.select("*", F.explode(weeks).alias("_week"))


def renter_overlapping_rentals(spark: SparkSession, base_dir: str,
                               pool_renter: int = 1) -> DataFrame:
    """Pairs of a renter's rentals whose periods overlap, the pool account excluded.

    A bucketed range join on (renter, week): each rental is listed once per week
    its period touches, and a pair is kept only in the week where its overlap
    starts, so candidates are limited to rentals active in the same week and each
    pair appears once. Most rentals last some days, so they are listed once or twice.
    """
    versions = Tables(spark, base_dir).agreements.select(
        "agreement_id", "renter_id", "pickup_at", rental_end().alias("end"), "status", "updated_at", "exported_at")
    periods = (current_agreements(versions)
               .filter((F.col("renter_id") != pool_renter) & (F.col("end") > F.col("pickup_at")))
               .select("agreement_id", "renter_id", "pickup_at", "end"))
    spread = by_week(periods)
    a, b = spread.alias("a"), spread.alias("b")
    start = F.greatest(F.col("a.pickup_at"), F.col("b.pickup_at"))
    finish = F.least(F.col("a.end"), F.col("b.end"))
    joined = a.join(b, (F.col("a.renter_id") == F.col("b.renter_id"))
                    & (F.col("a._week") == F.col("b._week"))
                    & (F.col("a.agreement_id") < F.col("b.agreement_id")))
    return (joined.filter((start < finish) & (F.trunc(start, "week") == F.col("a._week")))
            .select(F.col("a.renter_id").alias("renter_id"),
                    F.col("a.agreement_id").alias("first_agreement_id"),
                    F.col("b.agreement_id").alias("second_agreement_id"),
                    F.floor(micros_between(start, finish) / F.lit(60_000_000))
                    .cast("bigint").alias("overlap_minutes")))


RENTER_OVERLAPPING_RENTALS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY agreement_id
        ORDER BY updated_at DESC NULLS LAST, exported_at DESC NULLS LAST) AS _rn
    FROM agreements) WHERE _rn = 1),
c AS (SELECT agreement_id, renter_id, pickup_at AS a, coalesce(returned_at, due_back_at) AS b
      FROM latest WHERE status <> 'VOID' AND renter_id <> 1)
SELECT x.renter_id, x.agreement_id AS first_agreement_id, y.agreement_id AS second_agreement_id,
  CAST(date_diff('microsecond', greatest(x.a, y.a), least(x.b, y.b)) // 60000000 AS BIGINT) AS overlap_minutes
FROM c x JOIN c y ON x.renter_id = y.renter_id AND x.agreement_id < y.agreement_id
WHERE greatest(x.a, y.a) < least(x.b, y.b)"""


# --- version history and export lateness -------------------------------------------

CHANGE_COLUMNS = ["returned_at", "return_branch_id", "odometer_in_km", "fuel_in_pct",
                  "daily_rate", "discount_rate", "tax_rate", "extras", "status"]


def agreement_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each agreement revision, the business columns changed since the previous one.

    The previous version of a row is the greatest (updated_at, exported_at, ...)
    among the agreement's earlier rows.
    """
    rows = Tables(spark, base_dir).agreements.distinct()
    version = F.struct("updated_at", "exported_at", *CHANGE_COLUMNS)
    scanned = prior_max(rows, "agreement_id", ["updated_at", "exported_at", *CHANGE_COLUMNS],
                        version, "_prev")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in CHANGE_COLUMNS]))
    return (scanned.filter(F.col("_prev").isNotNull())
            .select("agreement_id", "updated_at",
                    F.col("_prev.updated_at").alias("previous_updated_at"),
                    changed.alias("changed")))


AGREEMENT_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM agreements),
l AS (SELECT *, row_number() OVER w AS n, lag(updated_at) OVER w AS previous_updated_at,
        lag(returned_at) OVER w AS p1, lag(return_branch_id) OVER w AS p2, lag(odometer_in_km) OVER w AS p3,
        lag(fuel_in_pct) OVER w AS p4, lag(daily_rate) OVER w AS p5, lag(discount_rate) OVER w AS p6,
        lag(tax_rate) OVER w AS p7, lag(extras) OVER w AS p8, lag(status) OVER w AS p9
      FROM d WINDOW w AS (PARTITION BY agreement_id ORDER BY updated_at, exported_at))
SELECT agreement_id, updated_at, previous_updated_at, list_filter([
  CASE WHEN returned_at IS DISTINCT FROM p1 THEN 'returned_at' END,
  CASE WHEN return_branch_id IS DISTINCT FROM p2 THEN 'return_branch_id' END,
  CASE WHEN odometer_in_km IS DISTINCT FROM p3 THEN 'odometer_in_km' END,
  CASE WHEN fuel_in_pct IS DISTINCT FROM p4 THEN 'fuel_in_pct' END,
  CASE WHEN daily_rate IS DISTINCT FROM p5 THEN 'daily_rate' END,
  CASE WHEN discount_rate IS DISTINCT FROM p6 THEN 'discount_rate' END,
  CASE WHEN tax_rate IS DISTINCT FROM p7 THEN 'tax_rate' END,
  CASE WHEN extras IS DISTINCT FROM p8 THEN 'extras' END,
  CASE WHEN status IS DISTINCT FROM p9 THEN 'status' END], lambda x: x IS NOT NULL) AS changed
FROM l WHERE n > 1"""


def late_export_audit(spark: SparkSession, base_dir: str, limit_minutes: int = 1440) -> DataFrame:
    """Export delay per month of change: median, 99th percentile, late and negative rows."""
    rows = (Tables(spark, base_dir).agreements.distinct()
            .select(month_start("updated_at").alias("month"),
                    minutes_between("updated_at", "exported_at").alias("delay")))
    counts = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > limit_minutes).alias("late_rows"),
        F.count_if(F.col("delay") < 0).alias("negative_rows"))
    quantiles = lower_quantiles(rows, ["month"], "delay", {"p50_delay": 0.50, "p99_delay": 0.99})
    return (counts.join(quantiles, "month")
            .select("month", "rows", "p50_delay", "p99_delay", "late_rows", "negative_rows"))


LATE_EXPORT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM agreements),
r AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month,
        date_diff('microsecond', updated_at, exported_at) / 60000000.0 AS delay FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY delay) AS rn,
        count(*) OVER (PARTITION BY month) AS n FROM r)
SELECT month, count(*) AS rows,
  max(delay) FILTER (WHERE rn = (n * 1 + 1) // 2) AS p50_delay,
  max(delay) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99_delay,
  count(*) FILTER (WHERE delay > 1440) AS late_rows, count(*) FILTER (WHERE delay < 0) AS negative_rows
FROM k GROUP BY month"""


# Row rules as SQL predicates, for the reference statement of the report.
RULE_SQL = [
    ("agreements", "return_after_pickup", "returned_at > pickup_at"),
    ("agreements", "due_after_pickup", "due_back_at > pickup_at"),
    ("agreements", "odometer_forward", "odometer_in_km >= odometer_out_km"),
    ("agreements", "rate_positive", "daily_rate > 0"),
    ("agreements", "discount_range", "discount_rate >= 0 AND discount_rate < 1"),
    ("agreements", "tax_range", "tax_rate >= 0 AND tax_rate < 1"),
    ("agreements", "fuel_range", "fuel_out_pct BETWEEN 0 AND 100 AND fuel_in_pct BETWEEN 0 AND 100"),
    ("reservations", "return_due_after_pickup", "return_due_at > pickup_due_at"),
    ("reservations", "booked_before_pickup", "booked_at <= pickup_due_at"),
]


def _constraint_report_sql() -> str:
    from fleetlens.plans.fleet import VEHICLE_DOUBLE_BOOKINGS_SQL
    parts = []
    for c in AGREEMENT_REQUIRED:
        parts.append(f"SELECT 'agreements' AS table_name, 'not_null_{c}' AS constraint_name, "
                     f"'NOT_NULL' AS kind, count(*) FILTER (WHERE {c} IS NULL) AS violating_rows "
                     "FROM agreements")
    for c in AGREEMENT_REQUIRED_WHEN_CLOSED:
        parts.append(f"SELECT 'agreements', 'not_null_{c}', 'NOT_NULL', "
                     f"count(*) FILTER (WHERE status = 'CLOSED' AND {c} IS NULL) FROM agreements")
    for table, name, predicate in RULE_SQL:
        parts.append(f"SELECT '{table}', '{name}', 'CHECK', "
                     f"count(*) FILTER (WHERE NOT ({predicate})) FROM {table}")
    for table, cols in TABLE_KEYS.items():
        keys = ", ".join(cols)
        parts.append(f"SELECT '{table}', 'unique_{table}', 'UNIQUE', CAST(coalesce(sum(n), 0) AS BIGINT) "
                     f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {keys} HAVING count(*) > 1)")
    for fk in FOREIGN_KEYS:
        parts.append(f"SELECT '{fk.child_table}', '{fk.name}', 'FOREIGN_KEY', count(*) "
                     f"FROM {fk.child_table} c WHERE c.{fk.child_column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column})")
    parts.append("SELECT 'agreements', 'no_overlap', 'NO_OVERLAP', count(*) FROM ("
                 + VEHICLE_DOUBLE_BOOKINGS_SQL + ")")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_REPORT_SQL = _constraint_report_sql()
