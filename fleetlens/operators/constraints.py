"""Declarative table constraints checked with DataFrame jobs.

Parquet tables do not enforce keys or CHECK rules, so each constraint kind is a
query returning its violations (an empty result is a pass):

* not-null: rows holding NULL in a required column;
* unique: key values held by two or more rows (NULLs compare equal);
* foreign key: child values with no parent row (NULL references pass);
* check rule: rows where the predicate is FALSE (NULL passes, as in SQL CHECK).

Counting variants return one number per constraint so a whole table's
constraints are summarised in one pass over it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"fk_{self.child_table}_{self.child_column}"


@dataclass
class Rule:
    table: str
    name: str
    predicate: Column = field(repr=False)


def null_columns(columns: list[str], conditional: dict[str, Column] | None = None) -> Column:
    """Array naming, in order, the columns that are NULL in a row.

    ``conditional`` maps further columns to the condition under which they are
    required.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    for c, when in (conditional or {}).items():
        checks.append(F.when(when & F.col(c).isNull(), F.lit(c)))
    return F.array_compact(F.array(*checks))


def key_text(df: DataFrame, cols: list[str]) -> Column:
    """A key rendered as text: parts joined by '|', timestamps as
    'YYYY-MM-DD HH:MM:SS', NULL as the empty string."""
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        if types[c].startswith("timestamp"):
            text = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        else:
            text = F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def repeated_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them.

    The count is combined map-side, so a hot key never gathers its rows in one task.
    """
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def orphans(child: DataFrame, child_column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Child values with no parent row and how many child rows hold each.

    Child rows are first reduced to one row per value, then anti-joined with the
    parent keys; NULL references are not orphans.
    """
    values = (child.filter(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_column).alias("_value")).distinct()
    return values.join(keys, "_value", "left_anti")


def broken_rules(df: DataFrame, rules: list[Rule]) -> Column:
    """Array of the names of the rules a row breaks (predicate FALSE)."""
    return F.array_compact(F.array(*[F.when(~r.predicate, F.lit(r.name)) for r in rules]))


def count_broken(rules: list[Rule]) -> list[Column]:
    """One aggregate per rule counting rows where it is FALSE."""
    return [F.count_if(~r.predicate).alias(r.name) for r in rules]


# --- row-returning checks for any DataFrame ---------------------------------------

def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows holding NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Repeated values of the key ``cols`` with their row counts (NULLs compare equal)."""
    return repeated_keys(df, cols)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    """Child rows whose key ``on`` matches no parent row; keys with a NULL part pass."""
    return child.dropna(subset=on).join(parent.select(*on).distinct(), on, "left_anti")


def check_rule(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is FALSE; NULL passes, as in SQL CHECK."""
    return df.filter(~predicate)
