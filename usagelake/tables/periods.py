"""Time-range pruning and time-bucket assignment for time-partitioned tables.

Timestamps and dates are handled as integers because Python cannot represent every date that Spark can.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from usagelake.functions.dates import DAY, HOUR
from usagelake.operators.joins import null_safe_join
from usagelake.operators.reports import create_report_df
from usagelake.tables.spec import SLABS_PER_DAY
from usagelake.tables.table import Table

# Limits the size of the pushed-down filter. Intervals are merged across their smallest gaps until they fit.
_MAX_FILTER_INTERVALS = 64


def read_time_ranges(
    table: Table,
    ranges_df: DataFrame,
    start_column: Column | str,
    end_column: Column | str,
) -> DataFrame:
    """Read the rows whose timestamp is null or falls in any inclusive range in ``ranges_df``.

    The result may include extra rows because ranges are coalesced. Partition pruning and predicate pushdown skip
    the partitions, files and pages outside them.
    """
    seconds_df = ranges_df.select(
        unix_seconds(start_column).alias("first"),
        unix_seconds(end_column).alias("last"),
    ).dropna()
    hourly_bounds_df = seconds_df.groupBy(floor(col("first") / HOUR.seconds)).agg(
        F.min("first"), F.max("last")
    )
    intervals = _coalesce_intervals(
        [(start, end) for _, start, end in hourly_bounds_df.collect()],
        _MAX_FILTER_INTERVALS,
    )

    spec = table.spec
    seconds_per_day = int(DAY.total_seconds())
    timestamp = col(spec.dated_by)
    day = (
        floor(col(spec.partition_by) / SLABS_PER_DAY)
        if spec.slab_rows
        else unix_date(spec.partition_by)
    )
    day_filters = (
        day.between(start // seconds_per_day, end // seconds_per_day)
        for start, end in intervals
    )
    time_filters = (
        (timestamp >= _timestamp_literal(start))
        & (timestamp < _timestamp_literal(end + 1))
        for start, end in intervals
    )
    return table.read().filter(
        reduce(or_, day_filters, day.isNull())
        & reduce(or_, time_filters, timestamp.isNull())
    )


def assign_time_buckets(table: Table, df: DataFrame) -> DataFrame:
    """Assign each day's rows to its latest time bucket if they fit, or split them by time into new buckets.

    ``df`` must already have its generated columns and is read twice. It is returned unchanged if the table spec
    does not set ``slab_rows``.
    """
    partition_column = table.spec.partition_by
    rows_per_bucket = table.spec.slab_rows
    if not rows_per_bucket:
        return df
    epoch_seconds = unix_seconds(table.spec.dated_by)
    daily_stats = (
        df.dropna(subset=[partition_column])
        .groupBy(partition_column)
        .agg(F.count("*"), F.min(epoch_seconds), F.max(epoch_seconds))
        .collect()
    )
    existing_buckets = (
        sorted(map(int, table.partitions.stored() - {None})) if table.exists() else []
    )
    last_bucket_by_day = {
        bucket - bucket % SLABS_PER_DAY: bucket for bucket in existing_buckets
    }
    bucket_row_counts = {}
    if candidate_buckets := [
        last_bucket_by_day[day] for day, *_ in daily_stats if day in last_bucket_by_day
    ]:
        bucket_row_counts = dict(
            table.read()
            .filter(table.partitions.among(candidate_buckets))
            .groupBy(partition_column)
            .count()
            .collect()
        )

    assignments = []
    for day, count, start, end in daily_stats:
        bucket = last_bucket_by_day.get(day, day)
        overflows = (
            bucket in bucket_row_counts
            and bucket_row_counts[bucket] + count > rows_per_bucket
        )
        assignments.append(
            (
                day,
                bucket + overflows,
                start,
                math.ceil((end + 1 - start) / math.ceil(count / rows_per_bucket)),
            )
        )
    assignments_df = create_report_df(
        df.sparkSession,
        assignments,
        f"{partition_column} BIGINT, _slab BIGINT, _start BIGINT, _seconds BIGINT",
    )
    bucket = col("_slab") + floor((epoch_seconds - col("_start")) / col("_seconds"))
    return (
        null_safe_join(df, assignments_df, [partition_column], "left")
        .withColumn(partition_column, bucket)
        .select(*df.columns)
    )


def _coalesce_intervals(
    intervals: list[tuple[int, int]], max_intervals: int
) -> list[tuple[int, int]]:
    """Merge the intervals into at most ``max_intervals``, adding as little extra coverage as possible."""
    if not intervals:
        return []
    (min_start, max_end), gaps = min(intervals), []
    for start, end in sorted(intervals):
        if start > max_end + 1:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_intervals - 1]
    bounds = [
        min_start,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_end,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _timestamp_literal(epoch_seconds: int) -> Column:
    return timestamp_seconds(lit(epoch_seconds))
