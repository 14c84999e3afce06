"""Time helpers that do not depend on the session time zone.

Timestamps are instants; calendar dates and hours are taken in UTC by
arithmetic on epoch microseconds, so a session set to another zone gives
the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding the timestamp."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def delay_hours(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from start to end."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def delay_micros(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))
