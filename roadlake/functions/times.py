"""UTC calendar arithmetic on timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def _floor_to(ts: Column, seconds: int) -> Column:
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to the minute."""
    return _floor_to(ts, 60)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the hour in UTC."""
    return _floor_to(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide epoch-aligned bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")
