"""Reading the rental tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into each scan, so callers select
only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_TABLES = (
    "rental_branches", "car_classes", "rate_cards", "fleet", "renters",
    "reservations", "agreements", "payments", "damage_reports", "sheet_rows",
)

# Declared keys of the rental tables (agreements carry several versions per
# agreement_id, so their key includes the version time).
TABLE_KEYS = {
    "rental_branches": ["branch_id"],
    "car_classes": ["class_code"],
    "rate_cards": ["rate_card_id"],
    "fleet": ["vehicle_id"],
    "renters": ["renter_id"],
    "reservations": ["reservation_id"],
    "agreements": ["agreement_id", "updated_at"],
    "payments": ["payment_id"],
    "damage_reports": ["report_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table with its declared schema (no inference)."""
    from fleetlens.sources.schemas import SCHEMAS
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).agreements`` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def as_dict(self, names=RENTAL_TABLES) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in names}
