"""Loading the whole rental database."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import database
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.storage import mark_committed
from fleetlens.sources.tables import Tables
from tests.conftest import assert_same_rows

COLUMNS = ["rows_loaded", "rows_rejected", "copies_dropped"]


def _counts(report):
    return {r.table_name: tuple(r[c] for c in COLUMNS) for r in report.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, sf_dir, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same_rows(database.load_rental_database(spark, base), database.LOAD_RENTAL_DATABASE_SQL, base)


def test_rejections_carry_on_and_reruns_add_nothing(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir).as_dict(database.LOAD_ORDER)
    store, branch = str(tmp_path / "store"), 1018
    without = tables | {"rental_branches": tables["rental_branches"].filter(F.col("branch_id") != branch)}
    _counts(database.load_database(spark, without, store))
    held = database.RentalDatabase(spark, store)

    # The missing branch takes vehicles, their rentals and the payments for them along.
    fleet = held.rejected("fleet").filter(F.array_contains("reasons", "fk_fleet_home_branch_id"))
    assert fleet.count() == tables["fleet"].filter(F.col("home_branch_id") == branch).distinct().count() > 0
    rentals = held.rejected("agreements").filter(F.array_contains("reasons", "fk_agreements_vehicle_id"))
    assert rentals.join(fleet, "vehicle_id", "left_semi").count() > 0
    lost = held.rejected("payments").filter(F.array_contains("reasons", "fk_payments_agreement_id"))
    loaded = held.table("agreements")
    assert lost.join(rentals, "agreement_id", "left_semi").count() > 0
    assert lost.join(loaded, "agreement_id", "left_semi").count() == 0
    assert held.table("payments").dropna(subset=["agreement_id"]).join(loaded, "agreement_id", "left_anti").count() == 0

    again = _counts(database.load_database(spark, without, store))
    assert all(loaded == rejected == 0 for loaded, rejected, _ in again.values()) and len(held.loads()) == 1

    # With the branch, rows rejected before are loaded, as if all had come at once.
    _counts(database.load_database(spark, tables, store))
    fresh = str(tmp_path / "fresh")
    database.load_database(spark, tables, fresh)
    for name in database.LOAD_ORDER:
        a, b = held.table(name), database.RentalDatabase(spark, fresh).table(name)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty(), name
        assert a.columns == tables[name].columns


def test_an_unfinished_load_is_not_seen(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir).as_dict(database.LOAD_ORDER)
    with pytest.raises(KeyError):
        database.load_database(spark, {name: tables[name] for name in database.LOAD_ORDER[:3]}, str(tmp_path))
    held = database.RentalDatabase(spark, str(tmp_path))
    assert held.loads() == [] and held.table("rental_branches") is None
    assert set(_counts(database.load_database(spark, {n: t.limit(0) for n, t in tables.items()}, str(tmp_path))).values()) == {(0, 0, 0)}
    assert held.loads() == []


def test_only_rows_equal_in_every_column_are_copies(spark, tmp_path):
    # Made-up payments: two a microsecond apart, a copy of one, and one for an unknown renter.
    at = datetime.datetime(2024, 5, 1, 12, 0, 0, 1)
    row = lambda paid_at, renter=None: (1, None, None, renter, paid_at, "CAPTURE", None, None, "OK", None, None)
    later = at + datetime.timedelta(microseconds=1)
    payments = [row(at), row(at), row(later), row(at, 7), row(at, 7)]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in database.LOAD_ORDER}
    tables["payments"] = spark.createDataFrame(payments, SCHEMAS["payments"])
    store = str(tmp_path / "store")
    assert _counts(database.load_database(spark, tables, store))["payments"] == (2, 1, 2)
    assert _counts(database.load_database(spark, tables, store))["payments"] == (0, 0, 5)

    # A store whose files also hold a digest of each row is read like any other.
    held, older = database.RentalDatabase(spark, store), str(tmp_path / "older")
    (spark.read.parquet(f"{store}/load={held.loads()[0]}/payments").withColumn("_row_digest", F.lit("0"))
     .write.partitionBy("quarantined").parquet(f"{older}/load=first/payments"))
    mark_committed(spark, older, "first")
    tables["payments"] = spark.createDataFrame([*payments, row(None)], SCHEMAS["payments"])
    assert _counts(database.load_database(spark, tables, older))["payments"] == (1, 0, 5)
    both = database.RentalDatabase(spark, older)
    assert both.table("payments").columns == tables["payments"].columns and both.table("payments").count() == 3
    assert both.rejected("payments").count() == 1
