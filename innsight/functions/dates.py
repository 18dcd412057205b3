"""Calendar expressions of the warehouse's date dimension and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def date_key(d: Column) -> Column:
    """Integer ``YYYYMMDD`` key of a date or timestamp (time of day ignored)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def padded_name(d: Column, pattern: str) -> Column:
    """Month (``MMMM``) or day (``EEEE``) name blank-padded to nine characters,
    the width of the longest English name."""
    return F.rpad(F.date_format(d, pattern), 9, " ")


def week_of_year(d: Column) -> Column:
    """Week number counted in 7-day blocks from 1 January (1 January is always
    week 1), unlike ISO weeks."""
    return (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int")


def midnight(d: Column) -> Column:
    """Midnight of a date, as ``timestamp_ntz``."""
    return F.to_date(d).cast("timestamp_ntz")


def lead_days(day: Column, paid_at: Column) -> Column:
    """Days from a payment time to the midnight of ``day``, fractional when the
    payment carries a time of day (seconds / 86,400)."""
    seconds = F.timestamp_diff("SECOND", paid_at, midnight(day))
    return seconds.cast("double") / F.lit(SECONDS_PER_DAY)


def year_from_key(key: Column) -> Column:
    """Calendar year of a ``YYYYMMDD`` date key."""
    return (key / F.lit(10000)).cast("int")
