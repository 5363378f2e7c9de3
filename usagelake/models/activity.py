"""User activity metrics and segment transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from usagelake.functions.dates import utc_date
from usagelake.functions.usage import MONEY_TOTAL_TYPE, activity_segment, sum_or_zero

RECENT_DAYS = 30


def lifetime_summary(events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate lifetime totals, first and last activity, and recency for each user with events."""
    first_day = utc_date(F.min("event_timestamp"))
    last_day = utc_date(F.max("event_timestamp"))
    return events.groupBy("user_id").agg(
        count("*").alias("total_events"),
        F.sum("tokens_used").alias("lifetime_tokens"),
        F.sum("cost_usd").alias("lifetime_cost"),
        F.max("event_timestamp").alias("last_activity"),
        F.min("event_timestamp").alias("first_activity"),
        count_distinct("model").alias("models_used"),
        datediff(last_day, first_day).alias("days_active"),
        (datediff(lit(as_of), last_day) <= RECENT_DAYS).alias("is_active_30d"),
    )


def new_and_returning(events: DataFrame) -> DataFrame:
    """Compute daily counts and spend for new and returning users.

    Events are pre-aggregated to one row per user and day, which bounds the size of each window partition.
    """
    dated_events = events.dropna(subset=["event_date"])
    user_days = dated_events.groupBy("user_id", "event_date").agg(
        F.sum("cost_usd").alias("cost")
    )
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    is_new, cost = col("is_new"), col("cost")
    return (
        user_days.withColumn("is_new", col("event_date") == first_day)
        .groupBy("event_date")
        .agg(
            count("*").alias("unique_users"),
            count_if(is_new).alias("new_users"),
            count_if(~is_new).alias("returning_users"),
            sum_or_zero(when(is_new, cost))
            .cast(MONEY_TOTAL_TYPE)
            .alias("new_cost_usd"),
            sum_or_zero(when(~is_new, cost))
            .cast(MONEY_TOTAL_TYPE)
            .alias("returning_cost_usd"),
        )
    )


def idle_days(as_of: date) -> Column:
    """Return an aggregate for the days between ``as_of`` and the last ``event_date`` before it, or null if none."""
    return datediff(
        lit(as_of), F.max(when(col("event_date") < as_of, col("event_date")))
    )


def segment_moves(
    users: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count users per segment transition between two dates, with their total spend before ``end_date``."""
    by_user = events.filter(col("event_date") < end_date).groupBy("user_id")
    usage = by_user.agg(
        idle_days(start_date).alias("idle_before"),
        idle_days(end_date).alias("idle_after"),
        F.sum("cost_usd").alias("cost"),
    )
    user_ids = users.select("user_id").dropna().distinct()
    return (
        user_ids.join(usage, "user_id", "left")
        .groupBy(
            activity_segment(col("idle_before")).alias("from_segment"),
            activity_segment(col("idle_after")).alias("to_segment"),
        )
        .agg(
            count("*").alias("user_count"),
            sum_or_zero("cost").cast(MONEY_TOTAL_TYPE).alias("lifetime_cost"),
        )
    )
