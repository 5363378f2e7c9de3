"""String normalization and parsing. Unparseable input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    initcap,
    lit,
    lower,
    overlay,
    regexp_replace,
    substring,
    trim,
    when,
)

# Basic email format: a local part, an at sign, and a domain containing a dot.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_DATE = r"\d{4}-\d\d-\d\d"
_LOCAL_TIME = _DATE + r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MINUTES_END = len("yyyy-MM-ddTHH:mm")


def proper_name(text: Column | str) -> Column:
    return initcap(trim(text))


def normalize_email(text: Column | str) -> Column:
    return lower(trim(text))


def digits_only(text: Column | str) -> Column:
    return regexp_replace(text, r"\D+", "")


def read_decimal(text: Column, decimal_type: str = "decimal(18,6)") -> Column:
    """Parse an optionally signed decimal. Return null for currency symbols, thousands separators or overflow."""
    return when(_full_match(text, _DECIMAL), text.try_cast(decimal_type))


def read_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return when(_full_match(text, _DATE), text.try_cast("date"))


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a T or space separator, defaulting to UTC if it has no offset.

    A plain cast would also accept year-only or time-only strings, and would apply the session time zone.
    """
    has_seconds = substring(text, _MINUTES_END + 1, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _MINUTES_END + 1, 0)
    )
    with_offset = when(_full_match(text, _LOCAL_TIME + _ZONE), with_seconds)
    return with_offset.when(
        _full_match(text, _LOCAL_TIME), concat(with_seconds, lit("Z"))
    ).try_cast("timestamp")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
