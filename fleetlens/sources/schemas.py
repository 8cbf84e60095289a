"""Declared schemas of the rental tables (Spark DDL), and catalog table creation.

Jobs read each table with its declared schema rather than inferring one, so a
file with a drifted type fails loudly at the scan instead of silently changing
results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import storage_root

SCHEMAS = {
    "rental_branches": "branch_id BIGINT, branch_code STRING, branch_name STRING, city STRING, "
                       "country_code STRING, region_name STRING, is_airport BOOLEAN, "
                       "opened_on DATE, closed_on DATE",
    "car_classes": "class_code STRING, class_name STRING, seats INT, doors INT, "
                   "transmission STRING, base_daily_rate DECIMAL(10,2), deposit DECIMAL(10,2), "
                   "min_driver_age INT, class_rank INT",
    "rate_cards": "rate_card_id BIGINT, branch_id BIGINT, class_code STRING, valid_from DATE, "
                  "valid_to DATE, daily_rate DECIMAL(10,2), weekly_rate DECIMAL(10,2), "
                  "km_included_per_day INT, extra_km_fee DECIMAL(6,2)",
    "fleet": "vehicle_id BIGINT, vin STRING, plate STRING, class_code STRING, make STRING, "
             "model STRING, model_year INT, fuel_type STRING, home_branch_id BIGINT, "
             "in_fleet_on DATE, out_of_fleet_on DATE, odometer_at_entry_km INT, "
             "list_price DECIMAL(12,2)",
    "renters": "renter_id BIGINT, first_name STRING, last_name STRING, email STRING, "
               "phone STRING, birth_date DATE, license_no STRING, license_country STRING, "
               "license_issued_on DATE, loyalty_tier STRING, home_country STRING, "
               "address STRING, marketing_opt_in BOOLEAN, signed_up_at TIMESTAMP_NTZ",
    "reservations": "reservation_id BIGINT, renter_id BIGINT, class_code STRING, "
                    "pickup_branch_id BIGINT, return_branch_id BIGINT, booked_at TIMESTAMP_NTZ, "
                    "pickup_due_at TIMESTAMP_NTZ, return_due_at TIMESTAMP_NTZ, status STRING, "
                    "cancelled_at TIMESTAMP_NTZ, channel STRING, prepaid BOOLEAN, "
                    "quoted_daily_rate DECIMAL(10,2), promo_code STRING",
    "agreements": "agreement_id BIGINT, reservation_id BIGINT, renter_id BIGINT, "
                  "vehicle_id BIGINT, pickup_branch_id BIGINT, return_branch_id BIGINT, "
                  "pickup_at TIMESTAMP_NTZ, due_back_at TIMESTAMP_NTZ, returned_at TIMESTAMP_NTZ, "
                  "odometer_out_km INT, odometer_in_km INT, fuel_out_pct INT, fuel_in_pct INT, "
                  "daily_rate DECIMAL(10,2), discount_rate DECIMAL(5,4), tax_rate DECIMAL(5,4), "
                  "extras ARRAY<STRING>, status STRING, updated_at TIMESTAMP_NTZ, "
                  "exported_at TIMESTAMP_NTZ",
    "payments": "payment_id BIGINT, agreement_id BIGINT, reservation_id BIGINT, "
                "renter_id BIGINT, paid_at TIMESTAMP_NTZ, kind STRING, amount DECIMAL(12,2), "
                "method STRING, status STRING, card_last4 STRING, processor_ref STRING",
    "damage_reports": "report_id BIGINT, agreement_id BIGINT, vehicle_id BIGINT, "
                      "reported_at TIMESTAMP_NTZ, reported_by STRING, severity STRING, "
                      "damaged_parts ARRAY<STRING>, repair_estimate DECIMAL(12,2), "
                      "description STRING",
    "maintenance": "visit_id BIGINT, vehicle_id BIGINT, branch_id BIGINT, kind STRING, "
                   "report_id BIGINT, taken_out_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, "
                   "odometer_km INT, workshop STRING, cost DECIMAL(12,2)",
    "sheet_rows": "source_file STRING, sheet_name STRING, row_no INT, booking_ref STRING, "
                  "renter_email STRING, plate STRING, pickup_branch STRING, "
                  "return_branch STRING, pickup_date STRING, return_date STRING, "
                  "daily_rate STRING, discount STRING, status STRING, notes STRING",
    "workbooks": "workbook_id BIGINT, partner STRING, file_name STRING, received_at TIMESTAMP_NTZ, "
                 "content BINARY",
}


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def create_tables(spark: SparkSession, database: str, names=tuple(SCHEMAS),
                  location: str | None = None, schemas=SCHEMAS) -> DataFrame:
    """Create missing catalog tables with the given schemas and list their columns.

    An existing table whose columns or types differ from its schema is an
    error, never silently altered. ``location`` places each table's files under
    ``<location>/<table>``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    listing = []
    for name in names:
        qualified = f"`{database}`.`{name}`"
        expected = _shape(spark.createDataFrame([], schemas[name]).schema)
        if spark.catalog.tableExists(name, database):
            found = _shape(spark.table(qualified).schema)
            if found != expected:
                raise ValueError(f"table {database}.{name} has columns {found}, expected {expected}")
        else:
            where = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
            columns = ", ".join(f"`{col}` {typ}" for col, typ in expected)
            spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet{where}")
        listing += [(name, i + 1, col, typ) for i, (col, typ) in enumerate(_shape(spark.table(qualified).schema))]
    return spark.createDataFrame(
        listing, "table_name string, position int, column_name string, data_type string")


def create_rental_tables(spark: SparkSession, base_dir: str, database: str = "rental") -> DataFrame:
    """Create the rental database's empty tables on the shared storage folder and list
    their columns. Names, order and types of the columns are those of the files in ``base_dir``."""
    names = tuple(name for name in SCHEMAS if name not in ("sheet_rows", "workbooks"))
    schemas = {name: spark.read.parquet(f"{base_dir}/{name}.parquet").schema for name in names}
    return create_tables(spark, database, names, f"{storage_root(spark)}/databases/{database}", schemas)
