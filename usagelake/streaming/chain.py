"""Streaming pipeline from the user-events topic to gold, with raw, parsed, clean and metrics stages.

The raw table is an archive from which downstream stages can be replayed. Gold needs exact distinct counts, which
Structured Streaming does not support, so it is computed in batch from the silver table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from usagelake.defaults import AS_OF
from usagelake.models import activity, metrics
from usagelake.models.events import VALIDITY_RULES, with_event_date
from usagelake.operators.dedup import first_per_key
from usagelake.operators.joins import union_all
from usagelake.operators.json_text import with_parsed_json
from usagelake.operators.reports import create_report_df
from usagelake.operators.row_rules import count_outcomes, passes_all_rules
from usagelake.sources.message_log import ArchivedLog, MessageLog
from usagelake.streaming.sinks import (
    CATCH_UP,
    KEEP_RUNNING,
    StreamOptions,
    append_stream,
    start_foreach_batch,
    await_and_read,
    ensure_target_table,
)
from usagelake.tables import bronze, gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.merging import prepare_merge
from usagelake.tables.table import Table

TOPIC = "user-events"
FIELDS = "user_id STRING, event_type STRING, model STRING, tokens_used INT, cost_usd DOUBLE, latency_ms INT"

# Raw rows that fail a drop rule are filtered out. Clean rows that fail a warn rule are counted but kept.
DROP_RULES = {"valid_json": "raw_value IS NOT NULL"}
WARN_RULES = {
    name: rule for name, rule in VALIDITY_RULES.items() if name != "valid_latency"
}

_DEDUP_KEY = ("user_id", "event_timestamp")
_LOG_ORDER = ("record_partition", "record_offset")
_COUNT_COLUMNS = ("passed_rows", "failed_rows", "null_rows")


def parsed_values(raw_df: DataFrame) -> DataFrame:
    """Apply the drop rules and parse the raw JSON into typed columns."""
    parsed_df = with_parsed_json(
        raw_df.filter(passes_all_rules(DROP_RULES)), "event", "raw_value", FIELDS
    )
    return parsed_df.select("event.*", "event_timestamp", *_LOG_ORDER)


def start_raw(
    message_log: MessageLog, target: Table, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Archive the topic as raw text, using the record timestamp as the event time."""
    raw_df = message_log.subscribe([TOPIC]).select(
        col("record_value").cast("string").alias("raw_value"),
        col("record_timestamp").alias("event_timestamp"),
        *_LOG_ORDER,
    )
    return append_stream(target, raw_df, options)


def start_parsed(
    source: Table,
    target: Table,
    quality_log: Table,
    options: StreamOptions = KEEP_RUNNING,
) -> list[StreamingQuery]:
    """Append parsed events to ``target``, and log how many rows each drop rule removed per micro-batch."""

    def log_counts(batch_df: DataFrame, batch_id: int) -> None:
        quality_log.append(
            count_outcomes(batch_df, DROP_RULES).withColumn("batch", lit(batch_id))
        )

    df = source.spark.readStream.table(source.name)
    return [
        append_stream(target, parsed_values(df), options),
        start_foreach_batch(quality_log, df, log_counts, options),
    ]


def start_clean(
    source: Table,
    target: Table,
    quality_log: Table,
    options: StreamOptions = KEEP_RUNNING,
) -> StreamingQuery:
    """Deduplicate events by user and timestamp, keeping the first by partition and offset, and log rule counts.

    Each micro-batch is merged into the affected date partitions. Unlike stateful streaming deduplication, this needs
    neither a watermark nor unbounded state, and the retained record does not depend on batch boundaries.

    A batch can replace existing rows, so warn rule counts are logged as deltas. They are logged before the merge, and
    only the first log entry per rule and batch is used, since a replay would see the already merged table.
    """

    def prepare_events(df: DataFrame) -> DataFrame:
        return with_event_date(
            parsed_values(df).dropna(subset=["user_id", "event_type"])
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge = prepare_merge(
            target, prepare_events(batch_df), _DEDUP_KEY, order=_LOG_ORDER
        )
        increments = count_outcomes(merge.arriving, WARN_RULES)
        decrements = count_outcomes(merge.leaving, WARN_RULES).withColumns(
            {c: -col(c) for c in _COUNT_COLUMNS}
        )
        deltas = _sum_counts_by_expectation(
            union_all([count_outcomes(batch_df, DROP_RULES), increments, decrements])
        )
        quality_log.append(deltas.withColumn("batch", lit(batch_id)))
        merge.apply()

    raw_df = source.spark.readStream.table(source.name)
    ensure_target_table(target, prepare_events(raw_df), options)
    quality_log.create()
    return start_foreach_batch(
        target, raw_df, merge_batch, options, also_written=[quality_log]
    )


def summarize_expectations(quality_log_df: DataFrame) -> DataFrame:
    """Aggregate the counts logged by ``start_clean`` or ``start_parsed`` into one row per rule."""
    totals_df = _sum_counts_by_expectation(
        first_per_key(quality_log_df, ["expectation", "batch"], ["recorded_at"])
    )
    rule_actions = [
        *((name, "drop") for name in DROP_RULES),
        *((name, "warn") for name in WARN_RULES),
    ]
    rules_df = create_report_df(
        quality_log_df.sparkSession, rule_actions, "expectation STRING, action STRING"
    )
    summary_df = rules_df.join(totals_df, "expectation", "left").fillna(0)
    return summary_df.select(
        *rules_df.columns,
        sum(map(col, _COUNT_COLUMNS)).alias("rows_checked"),
        *_COUNT_COLUMNS,
    )


def publish_daily_metrics(lake: Lakehouse) -> DataFrame:
    """Rebuild usage per day and model from the current clean events table."""
    clean_df = lake.table(silver.STREAM_CLEAN_EVENTS).read()
    return lake.publish(
        gold.STREAM_DAILY_METRICS, metrics.aggregate_daily_by_model(clean_df)
    )


def publish_user_360(lake: Lakehouse, as_of: date) -> DataFrame:
    """Rebuild lifetime usage and recency per user from the current clean events table."""
    clean_df = lake.table(silver.STREAM_CLEAN_EVENTS).read()
    return lake.publish(
        gold.STREAM_USER_360, activity.lifetime_summary(clean_df, as_of)
    )


def stream_raw_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Archive the user-events topic as raw text in bronze."""
    raw = (lake or Lakehouse.scratch(spark)).table(bronze.STREAM_VALUES)
    return await_and_read(
        raw, start_raw(ArchivedLog.among_inputs(spark, data_dir), raw, CATCH_UP)
    ).drop(*_LOG_ORDER)


def stream_parsed_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the raw archive into typed columns, dropping records with a null value."""
    lake = lake or Lakehouse.scratch(spark)
    stream_raw_events(spark, data_dir, lake)
    source, target, quality_log = map(
        lake.table, (bronze.STREAM_VALUES, silver.PARSED_VALUES, silver.PARSING_LOG)
    )
    return await_and_read(
        target, *start_parsed(source, target, quality_log, CATCH_UP)
    ).drop(*_LOG_ORDER)


def stream_clean_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the raw archive into a silver table of deduplicated events with a non-null user ID and event type."""
    lake = lake or Lakehouse.scratch(spark)
    stream_raw_events(spark, data_dir, lake)
    target = lake.table(silver.STREAM_CLEAN_EVENTS)
    quality_log = lake.table(silver.EXPECTATION_LOG)
    query = start_clean(lake.table(bronze.STREAM_VALUES), target, quality_log, CATCH_UP)
    return await_and_read(target, query).drop(*_LOG_ORDER)


def stream_expectation_counts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the pipeline through silver, and report how many rows passed and failed each drop or warn rule."""
    lake = lake or Lakehouse.scratch(spark)
    stream_clean_events(spark, data_dir, lake)
    return summarize_expectations(lake.table(silver.EXPECTATION_LOG).read())


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run the pipeline through gold, and publish usage per day and model."""
    lake = lake or Lakehouse.scratch(spark)
    stream_clean_events(spark, data_dir, lake)
    return publish_daily_metrics(lake)


def stream_user_360(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the pipeline through gold, and publish lifetime usage and recency per user."""
    lake = lake or Lakehouse.scratch(spark)
    stream_clean_events(spark, data_dir, lake)
    return publish_user_360(lake, as_of)


def _sum_counts_by_expectation(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("expectation").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
