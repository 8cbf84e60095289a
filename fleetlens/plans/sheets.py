"""Legacy booking-sheet jobs: conforming raw rows, loading them with a
quarantine for bad rows, and matching them against system agreements."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import normalized_email, normalized_plate
from fleetlens.session import storage_root
from fleetlens.sources.scratch import materialize
from fleetlens.sources.sheets import CONFORMED_COLUMNS, TEXT_COLUMNS, conform_rows
from fleetlens.sources.storage import has_children, rename_into
from fleetlens.sources.tables import Tables


def conform_sheet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed legacy sheet rows, one per input row, with failed cells named."""
    return conform_rows(Tables(spark, base_dir).sheet_rows).select(*CONFORMED_COLUMNS)


def _append_new(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Add the rows whose ``row_key`` the table does not hold yet, as one batch."""
    if has_children(spark, table_path, "batch="):
        rows = rows.join(spark.read.parquet(table_path).select("row_key"), "row_key", "left_anti")
        if rows.isEmpty():
            return
    batch = uuid.uuid4().hex
    rows.write.parquet(f"{table_path}/_staging/{batch}")
    if not rename_into(spark, f"{table_path}/_staging/{batch}", f"{table_path}/batch={batch}"):
        raise RuntimeError(f"could not publish batch {batch} of {table_path}")


def quarantine_sheet_rows(spark: SparkSession, base_dir: str,
                          bookings_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Load conformed sheet rows into a bookings table, divert rejected rows with
    their reasons to a quarantine folder, and report counts per source file.

    Identical copies of a row are dropped, not rejected. Both outputs know a row by
    a digest of its cells and take only rows they do not hold yet: loading a file
    again adds nothing, one that has grown adds its new rows, and an interrupted
    load is completed by the next run. Loads into the same folders run one at a time.
    """
    t = Tables(spark, base_dir)
    root = storage_root(spark) if bookings_path is None or quarantine_path is None else None
    bookings_path = (bookings_path or f"{root}/sheet_loads/bookings").rstrip("/")
    quarantine_path = (quarantine_path or f"{root}/sheet_loads/quarantine").rstrip("/")

    raw_cols = ["source_file", "sheet_name", "row_no", *TEXT_COLUMNS]
    grouped = t.sheet_rows.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_n"))
    grouped = grouped.withColumn("row_key", F.sha2(F.to_json(F.struct(*raw_cols)), 256))
    codes = t.rental_branches.select(F.upper(F.trim("branch_code")).alias("_code"),
                                     F.lit(True).alias("_known")).distinct()
    typed = conform_rows(grouped, carry=("_n", "row_key"))
    typed = typed.join(codes, F.upper(typed["pickup_branch"]) == codes["_code"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("is_header"), F.lit("HEADER_ROW")),
        F.when(F.size("errors") > 0, F.lit("CONVERSION_ERROR")),
        F.when(F.col("booking_ref").isNull(), F.lit("MISSING_BOOKING_REF")),
        F.when(~F.col("is_header") & F.col("pickup_date").isNull(), F.lit("MISSING_PICKUP_DATE")),
        F.when(~F.col("is_header") & F.col("return_date").isNull(), F.lit("MISSING_RETURN_DATE")),
        F.when(F.col("return_date") < F.col("pickup_date"), F.lit("RETURN_BEFORE_PICKUP")),
        F.when(F.col("_known").isNull(), F.lit("UNKNOWN_BRANCH"))))
    classified = materialize(typed.withColumn("reasons", reasons), "sheet_rows")
    out_cols = ["row_key", "source_file", "sheet_name", "row_no", "booking_ref", "renter_email", "plate",
                "pickup_branch", "return_branch", "pickup_date", "return_date", "daily_rate",
                "discount_rate", "status", "notes"]

    _append_new(spark, classified.filter(F.size("reasons") == 0).select(*out_cols), bookings_path)
    _append_new(spark, classified.filter(F.size("reasons") > 0).select(*out_cols, "errors", "reasons"), quarantine_path)
    return (classified.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows_read"),
        F.count_if(F.size("reasons") == 0).alias("rows_loaded"),
        F.count_if(F.size("reasons") > 0).alias("rows_rejected"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("copies_dropped")))


def sheet_vs_system_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy sheet bookings with no matching system agreement, with the reason.

    Agreement keys (renter email, vehicle plate, pickup day) are derived from
    each agreement row once and de-duplicated, then sheet rows are anti-joined
    against them: no renter-by-vehicle candidate pairs are ever formed.
    """
    t = Tables(spark, base_dir)
    sheet = (conform_rows(t.sheet_rows)
             .filter(~F.col("is_header") & F.col("renter_email").isNotNull()
                     & F.col("plate").isNotNull() & F.col("pickup_date").isNotNull())
             .select("source_file", "row_no", normalized_email("renter_email").alias("_email"),
                     normalized_plate("plate").alias("_plate"), "pickup_date")
             .distinct())
    emails = t.renters.select("renter_id", normalized_email("email").alias("_email"))
    plates = t.fleet.select("vehicle_id", normalized_plate("plate").alias("_plate"))
    keys = (t.agreements.filter(F.col("status") != "VOID")
            .select("renter_id", "vehicle_id", F.to_date("pickup_at").alias("pickup_date"))
            .distinct()
            .join(emails, "renter_id").join(plates, "vehicle_id")
            .select("_email", "_plate", "pickup_date").distinct())
    known_emails = emails.select("_email").distinct().withColumn("_has_renter", F.lit(True))
    known_plates = plates.select("_plate").distinct().withColumn("_has_vehicle", F.lit(True))
    unmatched = sheet.join(keys, ["_email", "_plate", "pickup_date"], "left_anti")
    flagged = (unmatched.join(known_emails, "_email", "left").join(known_plates, "_plate", "left"))
    reason = (F.when(F.col("_has_renter").isNull(), "NO_RENTER")
              .when(F.col("_has_vehicle").isNull(), "NO_VEHICLE").otherwise("NO_AGREEMENT"))
    return flagged.select("source_file", "row_no", reason.alias("reason"))


# Sheet conforming as reference SQL over a relation named ``source_rows``.
SHEET_CONFORM_CTES = r"""t AS (
  SELECT source_file, row_no,
    nullif(trim(booking_ref), '') AS booking_ref, nullif(trim(renter_email), '') AS renter_email,
    nullif(trim(plate), '') AS plate, nullif(trim(pickup_branch), '') AS pb,
    nullif(trim(pickup_date), '') AS pd,
    nullif(trim(return_date), '') AS rd, nullif(trim(daily_rate), '') AS dr,
    nullif(trim(discount), '') AS dc, nullif(trim(status), '') AS st
  FROM source_rows),
p AS (
  SELECT *, coalesce(booking_ref = 'Booking Ref', false) AS hdr,
    CASE WHEN regexp_full_match(pd, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(pd, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(pd, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(pd, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(pd, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN CAST(try_strptime(pd, '%d.%m.%Y %H:%M') AS DATE)
         WHEN regexp_full_match(pd, '\d+') AND length(pd) <= 7 AND CAST(pd AS INTEGER) <= 2958465
              THEN CAST(DATE '1899-12-30' + CAST(pd AS INTEGER) AS DATE) END AS pdate,
    CASE WHEN regexp_full_match(rd, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(rd, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(rd, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(rd, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(rd, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') THEN CAST(try_strptime(rd, '%d.%m.%Y %H:%M') AS DATE)
         WHEN regexp_full_match(rd, '\d+') AND length(rd) <= 7 AND CAST(rd AS INTEGER) <= 2958465
              THEN CAST(DATE '1899-12-30' + CAST(rd AS INTEGER) AS DATE) END AS rdate,
    CASE WHEN regexp_full_match(regexp_replace(dr, '[€\s,]', '', 'g'), '-?\d+(\.\d+)?')
         THEN TRY_CAST(regexp_replace(dr, '[€\s,]', '', 'g') AS DECIMAL(10,2)) END AS rate,
    CASE WHEN dc IS NULL THEN CAST(0 AS DECIMAL(5,4))
         WHEN regexp_full_match(dc, '\d+(\.\d+)?\s?%')
              THEN TRY_CAST(CAST(regexp_extract(dc, '^(\d+(\.\d+)?)', 1) AS DECIMAL(18,6)) / 100 AS DECIMAL(5,4))
         WHEN regexp_full_match(dc, '\d+(\.\d+)?') THEN TRY_CAST(dc AS DECIMAL(5,4)) END AS disc
  FROM t),
conformed AS (SELECT source_file, row_no, booking_ref, renter_email, plate, hdr AS is_header, pb,
  CASE WHEN NOT hdr THEN pdate END AS pickup_date,
  CASE WHEN NOT hdr THEN rdate END AS return_date,
  CASE WHEN NOT hdr THEN rate END AS daily_rate,
  CASE WHEN NOT hdr THEN disc END AS discount_rate,
  CASE WHEN hdr THEN NULL WHEN upper(st) IN ('NO SHOW', 'NO-SHOW') THEN 'NO_SHOW' ELSE upper(st) END AS status,
  CASE WHEN hdr THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN pd IS NOT NULL AND pdate IS NULL THEN 'pickup_date' END,
    CASE WHEN rd IS NOT NULL AND rdate IS NULL THEN 'return_date' END,
    CASE WHEN dr IS NOT NULL AND rate IS NULL THEN 'daily_rate' END,
    CASE WHEN dc IS NOT NULL AND disc IS NULL THEN 'discount' END], lambda x: x IS NOT NULL) END AS errors
FROM p)"""

CONFORM_SHEET_ROWS_SQL = ("WITH source_rows AS (SELECT * FROM sheet_rows), " + SHEET_CONFORM_CTES
                          + "\nSELECT source_file, row_no, booking_ref, renter_email, plate, pickup_date, "
                          "return_date, daily_rate, discount_rate, status, errors FROM conformed")


SHEET_VS_SYSTEM_MATCH_SQL = "WITH conf AS (" + CONFORM_SHEET_ROWS_SQL + r"""),
s AS (SELECT DISTINCT source_file, row_no, lower(trim(renter_email)) AS e,
        upper(regexp_replace(plate, '[\s\-]', '', 'g')) AS p, pickup_date
      FROM conf WHERE coalesce(booking_ref <> 'Booking Ref', true)
        AND renter_email IS NOT NULL AND plate IS NOT NULL AND pickup_date IS NOT NULL),
r AS (SELECT renter_id, lower(trim(email)) AS e FROM renters),
f AS (SELECT vehicle_id, upper(regexp_replace(plate, '[\s\-]', '', 'g')) AS p FROM fleet),
m AS (SELECT DISTINCT r.e, f.p, CAST(a.pickup_at AS DATE) AS d FROM agreements a
      JOIN r ON r.renter_id = a.renter_id JOIN f ON f.vehicle_id = a.vehicle_id
      WHERE a.status <> 'VOID')
SELECT s.source_file, s.row_no,
  CASE WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.e = s.e) THEN 'NO_RENTER'
       WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.p = s.p) THEN 'NO_VEHICLE'
       ELSE 'NO_AGREEMENT' END AS reason
FROM s WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.e = s.e AND m.p = s.p AND m.d = s.pickup_date)"""


QUARANTINE_SHEET_ROWS_SQL = ("WITH source_rows AS (SELECT DISTINCT * FROM sheet_rows), "
                             + SHEET_CONFORM_CTES + r""",
codes AS (SELECT DISTINCT upper(trim(branch_code)) AS code FROM rental_branches),
judged AS (
  SELECT c.source_file, is_header OR len(errors) > 0 OR booking_ref IS NULL
           OR (NOT is_header AND (pickup_date IS NULL OR return_date IS NULL))
           OR return_date < pickup_date
           OR NOT EXISTS (SELECT 1 FROM codes WHERE codes.code = upper(c.pb)) AS rejected
  FROM conformed c),
totals AS (SELECT source_file, count(*) AS rows_read, count(*) - count(DISTINCT sheet_rows) AS copies
           FROM sheet_rows GROUP BY source_file)
SELECT t.source_file, t.rows_read, count(*) FILTER (WHERE NOT j.rejected) AS rows_loaded,
  count(*) FILTER (WHERE j.rejected) AS rows_rejected, CAST(t.copies AS BIGINT) AS copies_dropped
FROM totals t JOIN judged j ON j.source_file = t.source_file
GROUP BY t.source_file, t.rows_read, t.copies""")
