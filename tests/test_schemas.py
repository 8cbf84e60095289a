"""Declared schemas and catalog table creation."""

import os
import tempfile

import pytest

from fleetlens.sources.schemas import SCHEMAS, create_rental_tables, create_tables


def test_declared_schemas_match_the_files(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        for name, ddl in SCHEMAS.items():
            found = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
            declared = spark.createDataFrame([], ddl).schema
            assert [(f.name, f.dataType) for f in found] == [(f.name, f.dataType) for f in declared]


def test_create_tables_is_repeatable_and_rejects_drift(spark):
    where = tempfile.mkdtemp(prefix="catalog-")
    listing = create_tables(spark, "rental_test", location=where)
    assert listing.filter("table_name = 'agreements'").count() == 20
    assert create_tables(spark, "rental_test", location=where).count() == listing.count()
    spark.sql("CREATE TABLE rental_test.fleet_drift (vehicle_id STRING) USING parquet "
              f"LOCATION '{where}/drift'")
    spark.sql("ALTER TABLE rental_test.fleet_drift RENAME TO rental_test.drifted")
    spark.sql("DROP TABLE rental_test.fleet")
    spark.sql(f"CREATE TABLE rental_test.fleet (vehicle_id STRING) USING parquet LOCATION '{where}/fleet2'")
    with pytest.raises(ValueError):
        create_tables(spark, "rental_test", names=("fleet",))


def test_rental_tables_are_created_once(spark, sf_dir):
    first = create_rental_tables(spark, sf_dir, "rental_once").collect()
    assert {r.table_name for r in first} == set(SCHEMAS) - {"sheet_rows", "workbooks"}
    assert create_rental_tables(spark, sf_dir, "rental_once").collect() == first
    assert spark.table("rental_once.agreements").isEmpty()


def test_rental_tables_have_the_columns_of_the_files(spark, tmp_path):
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], f"added DECIMAL(9,3), {ddl}").write.parquet(f"{tmp_path}/{name}.parquet")
    listing = create_rental_tables(spark, str(tmp_path), "rental_added").filter("position = 1").collect()
    assert len(listing) == len(SCHEMAS) - 2
    assert all((r.column_name, r.data_type) == ("added", "decimal(9,3)") for r in listing)
