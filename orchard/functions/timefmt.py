"""Local dates and display labels for UTC instants.

Timestamps are stored as UTC instants. Sessions run with
``spark.sql.session.timeZone=UTC`` so that ``to_date`` of an instant is its
UTC date; local calendars are reached with ``from_utc_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_TZ = "Asia/Singapore"


def local_time(ts: Column | str, tz: str = SHOP_TZ) -> Column:
    """Wall-clock time of a UTC instant in zone ``tz``."""
    return F.from_utc_timestamp(_c(ts), tz)


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of a UTC instant in zone ``tz``."""
    c = _c(ts)
    return F.to_date(c if tz == "UTC" else F.from_utc_timestamp(c, tz))


def clock_label(ts: Column | str, tz: str = SHOP_TZ) -> Column:
    """Label like ``08 Jan 2024, 12:05 am``: day, English month, year, 12-hour clock, lower-case marker."""
    t = local_time(ts, tz)
    return F.concat(F.date_format(t, "dd MMM yyyy, hh:mm"), F.lit(" "), F.lower(F.date_format(t, "a")))


def utc_day_bounds(as_of: str) -> tuple[Column, Column]:
    """``[as_of 00:00 UTC, next day 00:00 UTC)`` as timestamp literals.

    Comparing the raw column to these bounds lets Parquet min/max statistics
    skip row groups; deriving a date from the column first would not.
    """
    start = F.to_timestamp(F.lit(f"{as_of} 00:00:00"))
    return start, start + F.expr("INTERVAL 1 DAY")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
