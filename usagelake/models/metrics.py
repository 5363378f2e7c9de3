"""Usage metrics by day, hour and model. Null grouping keys form their own group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
)

from usagelake.functions.dates import utc_hour
from usagelake.functions.usage import count_events, latency_percentiles
from usagelake.operators.aggregation import aggregate_separately

TENANT_DAY_GRAIN = ("event_date", "tenant_id", "model", "provider")


def daily_by_tenant(events: DataFrame) -> DataFrame:
    return events.groupBy(*TENANT_DAY_GRAIN).agg(
        count("*").alias("total_events"),
        count_events("request").alias("total_requests"),
        count_events("response").alias("total_responses"),
        F.sum("tokens_used").alias("total_tokens"),
        avg("latency_ms").alias("avg_latency_ms"),
        F.sum("cost_usd").alias("total_cost"),
        count_distinct("user_id").alias("unique_users"),
    )


def daily_requests(events: DataFrame) -> DataFrame:
    """Aggregate request events by day. The two per-type counts are redundant but kept for downstream reports."""
    measures = (
        count("*").alias("total_requests"),
        count("*").alias("total_requests_count"),
        lit(0).cast("bigint").alias("total_responses_count"),
        F.sum("tokens_used").alias("total_tokens"),
        avg("latency_ms").alias("avg_latency_ms"),
        *latency_percentiles("_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.sum("cost_usd").alias("total_cost_usd"),
    )
    uniques = count_distinct("user_id").alias("unique_users"), count_distinct(
        "session_id"
    ).alias("unique_sessions")
    return aggregate_separately(
        events.filter(col("event_type") == "request"),
        TENANT_DAY_GRAIN,
        measures,
        uniques,
    )


def aggregate_daily_by_model(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "model").agg(
        count("*").alias("total_events"),
        F.sum("tokens_used").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost"),
        avg("latency_ms").alias("avg_latency"),
        count_distinct("user_id").alias("unique_users"),
    )


def aggregate_daily_by_provider(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate by day and provider over an inclusive date range. Partition pruning applies if partitioned by day."""
    in_range = events.filter(col("event_date").between(start_date, end_date))
    return in_range.groupBy("event_date", "provider").agg(
        count("*").alias("total_events"),
        count_events("error").alias("error_events"),
        F.sum("tokens_used").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost_usd"),
    )


def hourly_performance(events: DataFrame) -> DataFrame:
    return events.groupBy(
        "model", "provider", utc_hour("event_timestamp").alias("hour")
    ).agg(
        count("*").alias("total_calls"),
        avg("latency_ms").alias("avg_latency"),
        *latency_percentiles("_latency"),
        F.max("latency_ms").alias("max_latency"),
        F.sum("tokens_used").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost"),
    )


def to_hourly_totals(events: DataFrame) -> DataFrame:
    """Map each event to a partial aggregate for its hour, model and provider."""
    return events.select(
        utc_hour("event_timestamp").alias("hour"),
        "model",
        "provider",
        lit(1).alias("total_calls"),
        (col("event_type") == "error").cast("int").alias("error_calls"),
        col("tokens_used").alias("total_tokens"),
        col("latency_ms").alias("max_latency"),
        col("latency_ms").alias("total_latency"),
        isnotnull("latency_ms").cast("int").alias("timed_calls"),
    )


def aggregate_hourly_errors(totals: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate hourly call counts and error rates from any mix of ``to_hourly_totals`` rows and previous results."""
    additive_columns = (
        "total_calls",
        "error_calls",
        "total_tokens",
        "total_latency",
        "timed_calls",
    )
    return totals.groupBy("hour", "model", "provider").agg(
        *(F.sum(name).alias(name) for name in additive_columns),
        (F.sum("error_calls") / F.sum("total_calls")).alias("error_rate"),
        try_divide(F.sum("total_latency"), F.sum("timed_calls")).alias("avg_latency"),
        F.max("max_latency").alias("max_latency"),
        *extra_measures,
    )
