"""Reconcile tables that should contain the same events, and measure the late arrivals that cause them to drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from usagelake.functions.dates import utc_date
from usagelake.functions.usage import MONEY_TOTAL_TYPE, is_usage_event, sum_or_zero
from usagelake.models.events import EVENT_VALUES


def detect_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find missing, withdrawn, duplicated and stale events by comparing an incremental table with a full rebuild."""
    values = struct(*EVENT_VALUES, "event_date")
    # Each load writes an id at most once, so map-side aggregation would widen every row and barely cut the row count.
    id_window = Window.partitionBy("event_id")
    totals = {
        "copies": count("*").over(id_window),
        "stored_cost": F.sum("cost_usd").over(id_window),
    }
    actual = stored.withColumns(totals).select(
        "event_id", *totals, values.alias("stored_values")
    )
    expected = rebuilt.select("event_id", "cost_usd", values.alias("rebuilt_values"))
    drift_type = (
        when(isnull("copies"), "missing")
        .when(isnull("rebuilt_values"), "withdrawn")
        .when(col("copies") > 1, "duplicated")
        .when(col("stored_values") != col("rebuilt_values"), "stale")
    )
    # Both sides are already partitioned by id, which a null-safe join could not reuse. A plain join leaves null ids
    # unmatched, so group the few candidate mismatches by id to merge the null-id rows and collapse duplicates.
    candidates = actual.join(expected, "event_id", "full").filter(
        drift_type.isNotNull()
    )
    merged = candidates.groupBy("event_id").agg(
        *(F.max(name).alias(name) for name in candidates.columns[1:])
    )
    return merged.filter(drift_type.isNotNull()).select(
        "event_id",
        drift_type.alias("problem"),
        zeroifnull("copies").alias("stored_rows"),
        zeroifnull("stored_cost").alias("stored_cost_usd"),
        zeroifnull("cost_usd").cast(MONEY_TOTAL_TYPE).alias("rebuilt_cost_usd"),
    )


def summarize_late_arrivals(
    staged_events: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """For each lookback, summarize the dated events whose delay in days until ``first_delivered`` exceeds it."""
    days_late = datediff(utc_date("first_delivered"), "event_date").alias("days_late")
    by_delay = (
        staged_events.dropna(subset=["event_date"])
        .groupBy(days_late)
        .agg(count("*").alias("events"), F.sum("cost_usd").alias("cost"))
    )
    exceeds_lookback = col("days_late") > col("lookback_days")
    return (
        by_delay.withColumn("lookback_days", explode(lit(sorted(set(lookback_days)))))
        .groupBy("lookback_days")
        .agg(
            F.sum("events").alias("total_events"),
            sum_or_zero(when(exceeds_lookback, col("events"))).alias("later_events"),
            sum_or_zero(when(exceeds_lookback, col("cost")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("later_cost_usd"),
        )
        .withColumn("later_share", col("later_events") / col("total_events"))
    )


def reconcile_stream_with_batch(
    stream_events: DataFrame, batch_events: DataFrame
) -> DataFrame:
    """Count batch-only, stream-only, matching and mismatched events per day.

    Both inputs must have one row per ``event_id``.
    """

    def select_for_comparison(events: DataFrame, source: str) -> DataFrame:
        values = struct("user_id", "event_type", "model", "tokens_used")
        events_with_id = events.dropna(subset=["event_id"])
        return events_with_id.select(
            "event_id", values.alias(source), col("event_date").alias(f"{source}_date")
        )

    status = (
        when(isnull("stream"), "batch_only")
        .when(isnull("batch"), "stream_only")
        .when(col("batch") == col("stream"), "equal")
        .otherwise("different")
    )
    event_date = when(isnotnull("batch"), col("batch_date")).otherwise(
        col("stream_date")
    )
    return (
        select_for_comparison(batch_events, "batch")
        .join(
            select_for_comparison(stream_events.filter(is_usage_event()), "stream"),
            "event_id",
            "full",
        )
        .groupBy(event_date.alias("event_date"), status.alias("status"))
        .agg(
            count("*").alias("event_count"),
            sum_or_zero("batch.tokens_used").alias("batch_tokens"),
            sum_or_zero("stream.tokens_used").alias("stream_tokens"),
        )
    )
