"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (a timestamp)."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(width)) * F.lit(width))


def hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding ``ts``."""
    return floor_to(ts, 3600)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of ``ts`` as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
