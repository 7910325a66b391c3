"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def duration_exceeds(
    start: Column | str, end: Column | str, limit: timedelta
) -> Column:
    """Return whether the time from ``start`` to ``end`` exceeds ``limit``; null if either timestamp is null."""
    return F.unix_micros(end) - F.unix_micros(start) > limit // timedelta(
        microseconds=1
    )
