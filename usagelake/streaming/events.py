"""Streaming queries that maintain the silver and gold tables of parsed events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from usagelake.concurrency import run_concurrently
from usagelake.functions.dates import periods_since_epoch
from usagelake.functions.usage import is_usage_event
from usagelake.models import facts, metrics
from usagelake.models.events import EVENT_VALUES
from usagelake.models.log_records import EVENT_TOPICS, RECORD_ORDER, parse_events
from usagelake.operators.dedup import first_per_key
from usagelake.plans.upstream import get_keyed_models, get_keyed_users
from usagelake.session import ROCKSDB_STATE_STORE_CONF, unless_set
from usagelake.sources.message_log import ArchivedLog, MessageLog
from usagelake.storage import written_down
from usagelake.streaming.sinks import (
    CATCH_UP,
    KEEP_RUNNING,
    StreamOptions,
    append_stream,
    start_foreach_batch,
    await_and_read,
    ensure_target_table,
    require_no_preexisting_rows,
)
from usagelake.tables import gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.merging import insert, merge
from usagelake.tables.periods import read_time_ranges
from usagelake.tables.table import Table

# Time granularity at which the event id index tracks record timestamps.
_INDEX_PERIOD = timedelta(minutes=10)


def read_event_stream(log: MessageLog) -> DataFrame:
    return parse_events(log.subscribe(EVENT_TOPICS))


def start_distinct(
    log: MessageLog,
    table: Table,
    options: StreamOptions = KEEP_RUNNING,
    memory: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append events, deduplicated by event id within a window of ``memory`` on either side in record time.

    The first record of each event in a micro-batch is anti-joined against that window of the target table, so a
    duplicate outside the window is stored again. There is no watermark: late data may be duplicated but is never lost.
    """
    record_micros = unix_micros("record_timestamp")
    window_micros = memory // timedelta(microseconds=1)
    since = timestamp_micros(record_micros - window_micros)
    until = timestamp_micros(record_micros + window_micros)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with written_down(
            first_per_key(batch_df, ["event_id"], RECORD_ORDER)
        ) as deduped_df:
            seen_df = read_time_ranges(table, deduped_df, since, until).selectExpr(
                "event_id AS seen_id", "record_timestamp AS seen_at"
            )
            is_duplicate = (col("event_id") == col("seen_id")) & col("seen_at").between(
                since, until
            )
            insert(table, deduped_df.join(seen_df, is_duplicate, "left_anti"))

    return start_foreach_batch(
        table,
        read_event_stream(log).dropna(subset=["event_id"]),
        process_batch,
        options,
    )


def count_copies_per_event(events_df: DataFrame) -> DataFrame:
    """Count the rows per event id. A count above 1 means a duplicate arrived outside the deduplication window."""
    return events_df.groupBy("event_id").agg(count("*").alias("copies_stored"))


def start_latest(
    log: MessageLog, table: Table, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Upsert each micro-batch by event id, keeping the latest record of each event.

    An event can be corrected at any age. To locate its row without a full scan, the query maintains an index in
    Spark's state store, on executor disks, that maps each id to the few periods in which it was sent. A batch scans
    only those periods of the table and rewrites only the slabs that contain a replaced row.
    """
    merge_keys = ["event_id"]
    latest_first = [desc(name) for name in RECORD_ORDER]
    events_df = read_event_stream(log).dropna(subset=merge_keys)
    period = periods_since_epoch("record_timestamp", _INDEX_PERIOD)
    index_df = events_df.groupBy(*merge_keys).agg(collect_set(period).alias("sent_in"))
    since, until = (
        timestamp_seconds((col("period") + step) * _INDEX_PERIOD.seconds - step)
        for step in (0, 1)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with written_down(batch_df) as df:
            candidates_df = read_time_ranges(
                table, df.select(explode("sent_in").alias("period")), since, until
            )
            merge(
                table,
                df.filter("sent_in IS NULL").drop("sent_in"),
                merge_keys,
                order=latest_first,
                candidates=candidates_df,
            )

    require_no_preexisting_rows(table, options)
    ensure_target_table(table, events_df, options)
    with unless_set(table.spark, ROCKSDB_STATE_STORE_CONF):
        return start_foreach_batch(
            table,
            events_df.unionByName(index_df, allowMissingColumns=True),
            process_batch,
            options,
            "update",
        )


def start_hourly(
    log: MessageLog, table: Table, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Incrementally aggregate usage and error rate by event-time hour, model and provider.

    Each micro-batch adds its totals to the affected date partitions, which hold one row per hour and model regardless
    of volume. This needs no streaming state or watermark, so late records are always counted. Each partition is
    replaced atomically and records the batch id, so a retried batch skips the partitions it has already updated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = metrics.aggregate_hourly_errors(
            metrics.to_hourly_totals(batch_df), lit(batch_id).alias("last_batch")
        )
        with written_down(table.with_generated(totals_df)) as new_df:
            affected_dates = table.partitions.values_in(new_df)
            existing_df = table.read().filter(table.partitions.among(affected_dates))
            committed_dates = table.partitions.values_in(
                existing_df.filter(col("last_batch") == batch_id)
            )
            merged_df = metrics.aggregate_hourly_errors(
                existing_df.unionByName(new_df), F.max("last_batch").alias("last_batch")
            )
            table.replace_partitions(merged_df, affected_dates - committed_dates)

    require_no_preexisting_rows(table, options)
    usage_df = (
        read_event_stream(log)
        .filter(is_usage_event())
        .dropna(subset=["event_timestamp"])
    )
    return start_foreach_batch(table, usage_df, process_batch, options)


def start_keyed(
    log: MessageLog,
    users: Table,
    models: Table,
    table: Table,
    options: StreamOptions = KEEP_RUNNING,
) -> StreamingQuery:
    """Append usage events with surrogate keys, looked up in the dimensions as of query start."""
    keyed_df = facts.with_dimension_keys(
        read_event_stream(log).filter(is_usage_event()), users.read(), models.read()
    )
    fact_df = keyed_df.select(
        *RECORD_ORDER,
        "event_id",
        "date_key",
        "user_key",
        "model_key",
        "event_type",
        *facts.MEASURES,
    )
    return append_stream(table, fact_df, options)


def stream_upsert_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the log into a table that holds the latest record of each event."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.LATEST_EVENTS)
    query = start_latest(ArchivedLog.among_inputs(spark, data_dir), table, CATCH_UP)
    return await_and_read(table, query).select(
        "event_id", *EVENT_VALUES, "event_date", *RECORD_ORDER
    )


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the log into hourly usage and error rate metrics per model, including late records."""
    table = (lake or Lakehouse.scratch(spark)).table(gold.STREAM_HOURLY_METRICS)
    query = start_hourly(ArchivedLog.among_inputs(spark, data_dir), table, CATCH_UP)
    return await_and_read(table, query).drop(
        "total_latency", "timed_calls", "last_batch"
    )


def stream_keyed_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the user and model surrogate keys, then stream the log into a fact table that references them."""
    lake = lake or Lakehouse.scratch(spark)
    users = lake.table(silver.USER_POSITIONS)
    models = lake.table(silver.DIM_MODELS)
    run_concurrently(
        spark,
        lambda: users.overwrite(get_keyed_users(lake, data_dir)),
        lambda: models.overwrite(get_keyed_models(lake, data_dir)),
    )
    table = lake.table(gold.STREAM_FACT_EVENTS)
    query = start_keyed(
        ArchivedLog.among_inputs(spark, data_dir), users, models, table, CATCH_UP
    )
    return await_and_read(table, query).drop("record_timestamp")
