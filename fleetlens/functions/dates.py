"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _epoch_sql(name: str) -> str:
    return (f"(CAST(datediff(to_date({name}), DATE'1970-01-01') AS BIGINT) * {MICROS_PER_DAY}"
            f" + (hour({name}) * 3600 + minute({name}) * 60) * CAST(1000000 AS BIGINT)"
            f" + CAST(extract(SECOND FROM {name}) * 1000000 AS BIGINT))")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the calendar day and the time of day, so no session time zone
    (and no daylight-saving shift) ever enters the arithmetic. Pass a column
    name to get the expression built in one step.
    """
    if isinstance(ts, str):
        return F.expr(_epoch_sql(ts))
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), ts)
    time_of_day = ((F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60)
                   * F.lit(1_000_000) + (seconds * F.lit(1_000_000)).cast("bigint"))
    return days * F.lit(MICROS_PER_DAY) + time_of_day


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from start to end (negative when end is earlier).

    Arguments are columns or column names (names build the expression at once).
    """
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(f"({_epoch_sql(end)} - {_epoch_sql(start)})")
    return epoch_micros(end) - epoch_micros(start)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact hours from start to end as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(60_000_000.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(col), "month")


def to_ts(literal: str) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal ('YYYY-MM-DD[ HH:MM[:SS]]')."""
    return F.to_timestamp_ntz(F.lit(literal))


def to_day(literal: str) -> Column:
    return F.to_date(F.lit(literal))
