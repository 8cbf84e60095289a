"""Conforming raw legacy booking-sheet rows (every cell text) into typed rows.

Cells are trimmed and blanks become NULL. Dates accept ``YYYY-MM-DD``,
``DD/MM/YYYY``, ``DD.MM.YYYY HH:MM`` (time dropped) and whole-number spreadsheet
day serials (25569 = 1970-01-01); rates drop euro signs, spaces and thousands
commas; discounts take ``N%`` / ``N %`` as N/100 and plain numbers as fractions,
with a blank meaning 0. Every conversion is a JVM expression; a non-blank cell
that does not convert is NULL and named in the row's ``errors`` array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ["booking_ref", "renter_email", "plate", "pickup_branch", "return_branch",
                "pickup_date", "return_date", "daily_rate", "discount", "status", "notes"]
HEADER_MARK = "Booking Ref"
# Day 0 of the spreadsheet day-serial calendar, so that serial 25569 is 1970-01-01.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465


def blank_to_null(col: str) -> Column:
    trimmed = F.trim(F.col(col))
    return F.when(trimmed != "", trimmed)


def parse_sheet_date(text: Column) -> Column:
    """DATE from the accepted sheet formats; NULL for anything else or impossible dates."""
    serial = F.when(F.length(text) <= 7, text).try_cast("int")
    return (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                   F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))
            .when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"),
                  F.to_date(F.try_to_timestamp(text, F.lit("dd/MM/yyyy"))))
            .when(text.rlike(r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}$"),
                  F.to_date(F.try_to_timestamp(text, F.lit("dd.MM.yyyy HH:mm"))))
            .when(text.rlike(r"^\d+$") & (serial <= MAX_SERIAL),
                  F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial)))


def parse_discount(text: Column) -> Column:
    """DECIMAL(5,4) fraction from 'N%', 'N %' or a plain fraction; blank is 0."""
    percent = F.regexp_extract(text, r"^(\d+(?:\.\d+)?)\s?%$", 1)
    value = (F.when(text.isNull(), F.lit("0"))
             .when(percent != "", (percent.try_cast("decimal(12,6)") / F.lit(100)).cast("string"))
             .when(text.rlike(r"^\d+(\.\d+)?$"), text))
    return value


def normalize_status(text: Column) -> Column:
    upper = F.upper(text)
    return F.when(upper.isin("NO SHOW", "NO-SHOW"), F.lit("NO_SHOW")).otherwise(upper)


def conform_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed sheet rows with an ``errors`` array; header rows keep only their text.

    Keeps the trimmed branch codes and notes as well, for loading, and passes
    the ``carry`` columns through unchanged.
    """
    cells = raw.select("source_file", "sheet_name", "row_no",
                       *[blank_to_null(c).alias(c) for c in TEXT_COLUMNS], *carry)
    header = F.coalesce(F.col("booking_ref") == HEADER_MARK, F.lit(False))
    staged = (cells.withColumn("_header", header)
              .withColumn("_rate_text", F.regexp_replace("daily_rate", r"[€\s,]", "")))
    pickup = parse_sheet_date(F.col("pickup_date"))
    ret = parse_sheet_date(F.col("return_date"))
    rate = F.when(F.col("_rate_text").rlike(r"^-?\d+(\.\d+)?$"),
                  F.expr("try_cast(_rate_text AS decimal(10,2))"))
    discount = F.expr("try_cast(_discount_text AS decimal(5,4))")
    staged = (staged.withColumn("_discount_text", parse_discount(F.col("discount")))
              .withColumn("_pickup", pickup).withColumn("_return", ret)
              .withColumn("_rate", rate).withColumn("_discount", discount))
    failed = F.array_compact(F.array(
        F.when(F.col("pickup_date").isNotNull() & F.col("_pickup").isNull(), F.lit("pickup_date")),
        F.when(F.col("return_date").isNotNull() & F.col("_return").isNull(), F.lit("return_date")),
        F.when(F.col("daily_rate").isNotNull() & F.col("_rate").isNull(), F.lit("daily_rate")),
        F.when(F.col("discount").isNotNull() & F.col("_discount").isNull(), F.lit("discount"))))
    empty = F.array().cast("array<string>")

    def keep(value: Column) -> Column:
        return F.when(~F.col("_header"), value)

    return staged.select(
        "source_file", "sheet_name", "row_no", "booking_ref", "renter_email", "plate",
        "pickup_branch", "return_branch",
        keep(F.col("_pickup")).alias("pickup_date"),
        keep(F.col("_return")).alias("return_date"),
        keep(F.col("_rate")).alias("daily_rate"),
        keep(F.col("_discount")).alias("discount_rate"),
        keep(normalize_status(F.col("status"))).alias("status"),
        F.when(F.col("_header"), empty).otherwise(failed).alias("errors"),
        "notes", F.col("_header").alias("is_header"), *carry)


CONFORMED_COLUMNS = ["source_file", "row_no", "booking_ref", "renter_email", "plate",
                     "pickup_date", "return_date", "daily_rate", "discount_rate", "status",
                     "errors"]
