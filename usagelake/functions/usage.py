"""Metrics and classifications shared by the usage tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, percentile_approx, when

EVENT_TYPES = ("request", "response", "error")

# Maximum idle days for each activity segment, and minimum spend in USD for each spending tier.
SEGMENT_THRESHOLDS = {"active": 7, "recent": 30, "dormant": 90}
DEFAULT_SEGMENT = "inactive"
TIER_THRESHOLDS = {"enterprise": 1000, "business": 100, "pro": 10}
DEFAULT_TIER = "free"

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 10_000

MONEY_TOTAL_TYPE = "decimal(28,6)"


def is_usage_event() -> Column:
    return col("event_type").isin(*EVENT_TYPES)


def count_events(event_type: str) -> Column:
    """Return an aggregate that counts events of the given type."""
    return count_if(col("event_type") == event_type)


def sum_or_zero(column: Column | str) -> Column:
    """Return a sum aggregate that yields 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def latency_percentiles(suffix: str) -> list[Column]:
    """Return approximate p50, p95 and p99 aggregates of ``latency_ms`` from one bounded-size quantile sketch."""
    percentiles = percentile_approx(
        "latency_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return [
        percentiles[index].alias(name + suffix)
        for index, name in enumerate(PERCENTILES)
    ]


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers without floating-point arithmetic, rounding half up to six decimal places."""
    return (numerator.cast("decimal(19,0)") / denominator.cast("decimal(19,0)")).cast(
        "decimal(18,6)"
    )


def activity_segment(idle_days: Column) -> Column:
    """Map days since last activity to an activity segment. Null input means never active."""
    cases = (
        when(idle_days <= max_idle_days, segment)
        for segment, max_idle_days in SEGMENT_THRESHOLDS.items()
    )
    return coalesce(*cases, lit(DEFAULT_SEGMENT))


def spending_tier(spent: Column) -> Column:
    """Map lifetime spend in USD to a spending tier. Null input means no spend."""
    cases = (
        when(spent >= min_spend, tier) for tier, min_spend in TIER_THRESHOLDS.items()
    )
    return coalesce(*cases, lit(DEFAULT_TIER))
