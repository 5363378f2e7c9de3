"""Star schema fact tables built from staged events.

``users`` and ``models`` are dimensions keyed by ``user_key`` and ``model_key``. Unknown members get key -1.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from usagelake.functions.dates import date_key, hour_key, minutes_between, utc_date
from usagelake.functions.usage import (
    PERCENTILE_ACCURACY,
    count_events,
    exact_ratio,
    latency_percentiles,
)
from usagelake.models.dimensions import model_lookup, user_lookup
from usagelake.models.events import TOKEN_COUNT_COLUMNS
from usagelake.operators.aggregation import aggregate_separately
from usagelake.operators.joins import skew_join
from usagelake.operators.numbering import with_row_number
from usagelake.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_intervals,
    merge_intervals,
)
from usagelake.operators.surrogate_keys import (
    UNKNOWN_KEY,
    build_fact_rows,
    with_surrogate_keys,
)

MEASURES = ("tokens_used", "cost_usd", "latency_ms")

_SESSION_USAGE_COLUMNS = (
    "requests_in_session",
    "tokens_in_session",
    "cost_in_session_usd",
    "models_used",
    "error_count",
)


def with_dimension_keys(
    events: DataFrame, users: DataFrame, models: DataFrame
) -> DataFrame:
    """Replace the date, model and user with dimension keys. Supports batch and streaming events."""
    keys = {
        "date_key": date_key("event_date"),
        "model_key": model_lookup(models),
        "user_key": user_lookup(users),
    }
    return build_fact_rows(events, keys).drop("event_date")


def event_fact(events: DataFrame, users: DataFrame, models: DataFrame) -> DataFrame:
    return with_dimension_keys(events, users, models).select(
        "event_id",
        "date_key",
        "model_key",
        "user_key",
        "tenant_id",
        "session_id",
        "event_type",
        *MEASURES,
    )


def daily_usage(events: DataFrame, users: DataFrame, models: DataFrame) -> DataFrame:
    """Aggregate usage by day, model, user and tenant. Input and output token totals are null for unmetered events.

    Distinct counts make an aggregation with percentiles several times more expensive, so they are only used for
    unknown users, the only ones that can share a row. ``events`` is scanned three times, so materialize it first.
    """
    missing_columns = {
        name: lit(None).cast("bigint")
        for name in TOKEN_COUNT_COLUMNS
        if name not in events.columns
    }
    dated = events.dropna(subset=["event_timestamp"]).withColumns(missing_columns)
    first_seen_dates = dated.groupBy("user_id").agg(
        F.min("event_date").alias("first_day")
    )
    per_user = with_surrogate_keys(first_seen_dates, {"user_key": user_lookup(users)})
    keyed = skew_join(
        with_surrogate_keys(dated, {"model_key": model_lookup(models)}),
        per_user,
        ["user_id"],
        "inner",
    )
    is_new = col("event_date") == col("first_day")
    is_known = col("user_key") != UNKNOWN_KEY

    def aggregate_usage(
        df: DataFrame, unique_users: Column, new_users: Column
    ) -> DataFrame:
        grain = (
            date_key("event_date").alias("date_key"),
            "model_key",
            "user_key",
            "tenant_id",
        )
        return df.groupBy(*grain).agg(
            count_events("request").alias("total_requests"),
            F.sum("input_tokens").alias("total_tokens_input"),
            F.sum("output_tokens").alias("total_tokens_output"),
            F.sum("tokens_used").alias("total_tokens"),
            F.sum("cost_usd").alias("total_cost_usd"),
            _avg_latency(),
            *latency_percentiles("_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
            unique_users.alias("unique_users"),
            new_users.alias("new_users"),
            (unique_users - new_users).alias("returning_users"),
        )

    user = col("user_id")
    known = aggregate_usage(keyed.filter(is_known), lit(1), F.max(is_new).cast("int"))
    unknown = aggregate_usage(
        keyed.filter(~is_known),
        count_distinct(user),
        count_distinct(when(is_new, user)),
    )
    return known.union(unknown)


def hourly_usage(events: DataFrame, models: DataFrame) -> DataFrame:
    keyed = with_surrogate_keys(
        events.dropna(subset=["event_timestamp"]), {"model_key": model_lookup(models)}
    )
    time_keys = {
        "hour_key": hour_key("event_timestamp"),
        "date_key": date_key("event_date"),
    }
    measures = (
        count_events("request").alias("total_requests"),
        F.sum("tokens_used").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost_usd"),
        _avg_latency(),
        percentile_approx("latency_ms", 0.95, PERCENTILE_ACCURACY).alias(
            "p95_latency_ms"
        ),
    )
    count_measures = (
        count_distinct("user_id").alias("unique_users"),
        exact_ratio(count_events("error"), count("*")).alias("error_rate"),
    )
    return aggregate_separately(
        keyed.withColumns(time_keys),
        [*time_keys, "model_key"],
        measures,
        count_measures,
    )


def client_sessions(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per ``session_id``. A session with multiple users is attributed to the user of its first event."""
    sessions = (
        events.dropna(subset=["session_id", "event_timestamp"])
        .groupBy("session_id")
        .agg(
            F.min(struct("event_timestamp", "user_id"))["user_id"].alias("user_id"),
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            *_session_usage_aggregates(),
        )
    )
    keys = {
        "user_key": user_lookup(users),
        "date_key": date_key(utc_date("session_start")),
    }
    return with_surrogate_keys(
        with_row_number(sessions, ["session_id"], "session_key"), keys
    ).select(
        "session_key",
        "session_id",
        *keys,
        *_session_time_columns(),
        *_SESSION_USAGE_COLUMNS,
    )


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per user session, starting a new session after inactivity longer than ``gap``."""
    intervals = aggregate_activity_intervals(
        events.dropna(subset=["event_timestamp"]),
        "user_id",
        "event_timestamp",
        gap,
        *_session_usage_aggregates(),
        count("*").alias("events_in_session"),
    )
    sum_types = {
        "requests_in_session": "int",
        "tokens_in_session": "bigint",
        "cost_in_session_usd": "decimal(18,6)",
        "error_count": "int",
        "events_in_session": "bigint",
    }
    models_used = sort_array(array_distinct(flatten(collect_set("models_used")))).alias(
        "models_used"
    )
    totals = (
        F.sum(name).cast(sum_type).alias(name) for name, sum_type in sum_types.items()
    )
    sessions = merge_intervals(intervals, "user_id", gap, models_used, *totals)
    return sessions.select(
        "user_id",
        *_session_time_columns(),
        *_SESSION_USAGE_COLUMNS,
        "events_in_session",
    )


def _avg_latency() -> Column:
    return exact_ratio(F.sum("latency_ms"), count("latency_ms")).alias("avg_latency_ms")


def _session_time_columns() -> list[Column | str]:
    duration = minutes_between("session_start", "session_end").alias(
        "session_duration_minutes"
    )
    return ["session_start", "session_end", duration]


def _session_usage_aggregates() -> list[Column]:
    return [
        count_events("request").alias("requests_in_session"),
        F.sum("tokens_used").alias("tokens_in_session"),
        F.sum("cost_usd").alias("cost_in_session_usd"),
        sort_array(collect_set("model")).alias("models_used"),
        count_events("error").alias("error_count"),
    ]
