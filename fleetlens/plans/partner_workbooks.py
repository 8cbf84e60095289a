"""Populating customers, vehicles and rentals from the workbooks of partner agencies.

A workbook's Rentals sheet refers to its Customers and Vehicles sheets. Each import
stores what new workbooks hold in three tables, and rejected rows and unreadable files
with their reasons in a fourth; all four become visible together. Workbooks imported
before are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import storage_root
from fleetlens.sources.scratch import materialize
from fleetlens.sources.storage import committed, mark_committed
from fleetlens.sources.tables import Tables
from fleetlens.sources.workbooks import read_workbooks

SOURCE = ["workbook_id", "partner", "received_at"]
RENTAL = ["partner", "rental_no", "email", "plate", "class_code", "branch_id", "pickup_date", "return_date", "daily_rate"]


def _cell(name: str) -> Column:
    """Trimmed text below a header, whatever its case and outer spaces; null if blank."""
    named = F.filter(F.map_entries("cells"), lambda e: F.lower(F.trim(e.key)) == name)
    return F.nullif(F.trim(F.get(named, 0)["value"]), F.lit(""))


def _number(text: Column, kind: str) -> Column:
    return text.try_cast(kind)


def _date(text: Column) -> Column:
    """The day of an ISO date, with or without a time."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?)?$"), F.left(text, F.lit(10))).try_cast("date")


def _same_number(text: Column) -> Column:
    """Text in which numbers are equal however they were typed."""
    return F.coalesce(_number(text, "decimal(30,6)").cast("string"), text)


def _sheet(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(F.lower(F.trim("sheet_name")) == name)


def resolve_rentals(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Rentals of workbook rows with the values they refer to, and the `reasons` to reject each."""
    customers = _sheet(rows, "customers").select("workbook_id", _same_number(_cell("customer no")).alias("_customer"), F.lower(_cell("email")).alias("email"))
    vehicles = _sheet(rows, "vehicles").select("workbook_id", _cell("plate").alias("plate"), _cell("class").alias("class_code"), F.lit(True).alias("_vehicle"))
    codes = branches.groupBy(F.upper("branch_code").alias("_branch")).agg(F.min("branch_id").alias("branch_id"))
    number = _number(_cell("rental no"), "decimal(24,4)")
    rentals = _sheet(rows, "rentals").select(
        *SOURCE, "row_no", "cells", F.when(number == F.floor(number), number).try_cast("bigint").alias("rental_no"), _same_number(_cell("customer no")).alias("_customer"),
        _cell("plate").alias("plate"), F.upper(_cell("branch")).alias("_branch"), _date(_cell("pickup")).alias("pickup_date"),
        _date(_cell("return")).alias("return_date"), _number(_cell("daily rate"), "decimal(10,2)").alias("daily_rate"))
    found = (rentals.join(customers.withColumn("_known", F.lit(True)), ["workbook_id", "_customer"], "left")
             .join(vehicles, ["workbook_id", "plate"], "left").join(codes, "_branch", "left"))
    checks = {"no_" + name: F.col(name).isNull() for name in ("rental_no", "pickup_date", "return_date", "daily_rate")} | {
        "return_before_pickup": F.col("return_date") < F.col("pickup_date"), "unknown_branch": F.col("branch_id").isNull(),
        "unknown_customer": F.col("_known").isNull(), "unknown_vehicle": F.col("_vehicle").isNull()}
    reasons = F.array_compact(F.array(*[F.when(broken, reason) for reason, broken in checks.items()]))
    return found.select(*SOURCE, "row_no", *RENTAL[1:], "cells", reasons.alias("reasons"))


def import_workbooks(spark: SparkSession, workbooks: DataFrame, branches: DataFrame, store: str) -> None:
    """Import the workbooks that `store` does not hold yet. Imports take turns."""
    store = store.rstrip("/")
    imported = stored_table(spark, store, "files")
    if imported is not None:
        workbooks = workbooks.join(imported.select("workbook_id"), "workbook_id", "left_anti")
    # Few files hold many rows each, so they are spread over all tasks before they are opened.
    rows = materialize(read_workbooks(workbooks.select(*SOURCE, "file_name", "content").repartition(spark.sparkContext.defaultParallelism, "workbook_id")), "workbook_rows")
    if rows.isEmpty():
        return
    rentals = materialize(resolve_rentals(rows, branches), "partner_rentals")
    load = uuid.uuid4().hex
    source = [*SOURCE, "row_no"]
    tables = {
        "files": workbooks.select(*SOURCE, "file_name"),
        "customers": _sheet(rows, "customers").select(*source, _cell("customer no").alias("customer_no"), _cell("name").alias("name"),
                                                      F.lower(_cell("email")).alias("email"), _cell("licence no").alias("licence_no")),
        "vehicles": _sheet(rows, "vehicles").select(*source, *[_cell(name).alias(column) for name, column in (
            ("plate", "plate"), ("class", "class_code"), ("make", "make"), ("model", "model"))]),
        "rentals": rentals.filter(F.size("reasons") == 0).drop("cells", "reasons"),
        "quarantine": rentals.filter(F.size("reasons") > 0).select(*source, "cells", "reasons").unionByName(
            rows.filter("error is not null").select(*source, "cells", F.array("error").alias("reasons"))),
    }
    for name, table in tables.items():
        table.write.parquet(f"{store}/import={load}/{name}")
    mark_committed(spark, store, load)


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """All rows of `files`, `customers`, `vehicles`, `rentals` or `quarantine`, or None before the first import."""
    loads = committed(spark, store)
    return spark.read.parquet(*[f"{store.rstrip('/')}/import={load}/{name}" for load in loads]) if loads else None


def partner_rentals(spark: SparkSession, store: str) -> DataFrame:
    """The current state of each partner's rentals: as last reported, in the last row that was accepted."""
    last = Window.partitionBy("partner", "rental_no").orderBy(F.desc("received_at"), F.desc("workbook_id"), F.desc("row_no"))
    return stored_table(spark, store, "rentals").withColumn("_n", F.row_number().over(last)).filter("_n = 1").select(*RENTAL)


def import_partner_workbooks(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Import the table of partner workbooks into a store, by default a new one, and return the rentals."""
    t = Tables(spark, base_dir)
    store = store or f"{storage_root(spark)}/partner_workbooks/{uuid.uuid4().hex}"
    import_workbooks(spark, t.workbooks, t.rental_branches, store)
    return partner_rentals(spark, store)


def load_rental_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the partner workbooks as text cells, and why files could not be read."""
    return read_workbooks(Tables(spark, base_dir).workbooks)
