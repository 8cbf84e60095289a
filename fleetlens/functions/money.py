"""Money and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(col: Column) -> Column:
    """Round half-up to cents and type as DECIMAL(18,2).

    ``round`` on a decimal rounds half-up, so 76.285 becomes 76.29.
    """
    return F.round(col, 2).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of amounts as DECIMAL(18,2); 0.00 on empty input."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
