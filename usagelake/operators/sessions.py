"""Sessionize each key's activity using an inactivity gap.

Rows are pre-aggregated into time buckets as wide as the gap. All rows in a bucket belong to the same session, so
the ordered window over each key processes at most one row per bucket, even for hot keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from usagelake.functions.dates import periods_since_epoch

SESSION_GAP = timedelta(minutes=30)


def aggregate_activity_intervals(
    df: DataFrame, key: str, time: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate the rows per key and time bucket into ``session_start``, ``session_end`` and the measures."""
    if gap <= timedelta(0) or gap.microseconds:
        raise ValueError("The gap must be a positive number of whole seconds.")
    return (
        df.groupBy(key, periods_since_epoch(time, gap).alias("_slot"))
        .agg(
            F.min(time).alias("session_start"),
            F.max(time).alias("session_end"),
            *measures,
        )
        .drop("_slot")
    )


def merge_intervals(
    intervals_df: DataFrame, key: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, and aggregate their measures.

    A session is itself an interval, so existing sessions can be merged incrementally with intervals from new rows.
    """
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(previous_max_end)
    return (
        intervals_df.withColumn(
            "_after_pause", idle_micros > gap // timedelta(microseconds=1)
        )
        .withColumn("_session", count_if("_after_pause").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *measures,
        )
        .drop("_session")
    )
