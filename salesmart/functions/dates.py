"""Conversions between dates, timestamps and the star schema's numeric date keys."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def date_key(day: Column | str) -> Column:
    """Convert a date column to a yyyymmdd integer key."""
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def floor_div(column: str, divisor: int) -> Column:
    """Floor-divide an integer column. The result is exact over the full 64-bit range."""
    return F.expr(f"`{column}` div {divisor} - if(`{column}` % {divisor} < 0, 1, 0)")


def month_key() -> Column:
    """Derive the yyyymm key from `date_key`, even if that is not a valid date."""
    return floor_div("date_key", 100)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def subtract_months(day: Column, months: int) -> Column:
    """Subtract `months` from a date, mapping month-end dates to month-end dates."""
    shifted = F.add_months(day, -months)
    return F.when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)
