"""Helpers for UTC dates, hours and their keys, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def today() -> date:
    return datetime.now(UTC).date()


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def in_utc(collected: Any) -> Any:
    """Convert a collected timestamp to UTC and return other values unchanged.

    Spark returns timestamps in local time, where DST can shift date arithmetic by an hour.
    """
    return collected.astimezone(UTC) if isinstance(collected, datetime) else collected


def periods_since_epoch(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(instant) / period.total_seconds())


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return timestamp_seconds(periods_since_epoch(instant, HOUR) * HOUR.seconds)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def hour_key(instant: Column | str) -> Column:
    """Return the timestamp's UTC hour as a yyyyMMddHH integer key."""
    return date_key(utc_date(instant)) * 100 + pmod(
        periods_since_epoch(instant, HOUR), 24
    ).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end`` as a decimal, rounded half up to six places."""
    micros = (unix_micros(end) - unix_micros(start)).cast("decimal(20,0)")
    return (micros / 60_000_000).cast("decimal(18,6)")
