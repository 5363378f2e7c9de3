"""Bounded-size daily sketches that can be merged over longer periods without rescanning the events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
    xxhash64,
)

from usagelake.functions.usage import PERCENTILES

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
USER_SKETCH_BITS = 14
# A KLL sketch of this size has a maximum rank error of about 0.2% and uses roughly 30 kB.
LATENCY_SKETCH_SIZE = 1200


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    # Hash the ids first because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS)
    by_day = events.dropna(subset=["event_date"]).groupBy("event_date")
    return by_day.agg(count("*").alias("total_events"), user_sketch.alias("users"))


def estimate_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over rolling windows of ``window_days`` days, ending on each day with events.

    Each daily sketch is exploded to the dates whose windows include it, so no task has to process every day.
    """
    day_offset = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(day_offset < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    )
    return (
        exploded.groupBy(date_add("event_date", day_offset).alias("event_date"))
        .agg(
            F.sum(when(day_offset == 0, col("total_events"))).alias("total_events"),
            *estimates,
        )
        .dropna(subset=["total_events"])
    )


def build_daily_latency_sketches(events: DataFrame) -> DataFrame:
    by_day = events.dropna(subset=["event_date"]).groupBy("model", "event_date")
    return by_day.agg(
        count("*").alias("total_calls"),
        F.max("latency_ms").alias("max_latency"),
        kll_sketch_agg_bigint("latency_ms", LATENCY_SKETCH_SIZE).alias("latencies"),
    )


def roll_up_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate latency percentiles per model at daily, monthly and all-time grain."""
    periods = expr(
        "stack(3, 'day', event_date, 'month', trunc(event_date, 'month'), 'all', NULL) AS (grain, period_start)"
    )
    merged_sketch = kll_merge_agg_bigint("latencies", LATENCY_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(PERCENTILES.values()))
    )
    return (
        sketches.select("*", periods)
        .groupBy("model", "grain", "period_start")
        .agg(
            F.sum("total_calls").alias("total_calls"),
            *(
                quantiles[index].cast("double").alias(f"{name}_latency")
                for index, name in enumerate(PERCENTILES)
            ),
            F.max("max_latency").alias("max_latency"),
        )
    )
