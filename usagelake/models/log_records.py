"""Parse message log records into events. Supports batch and streaming DataFrames unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, isnull, try_validate_utf8, when

from usagelake.functions.text import read_instant
from usagelake.models.events import with_event_date
from usagelake.operators.dedup import greatest_per_key
from usagelake.operators.json_text import with_parsed_json

# Event topics and the schema of an event's JSON value.
EVENT_TOPICS = ("user-events", "api-calls", "billing-events")
EVENT_FIELDS = """
    event_id STRING, user_id STRING, event_type STRING, model STRING, provider STRING, tokens_used INT,
    cost_usd DOUBLE, latency_ms INT, session_id STRING, tenant_id STRING, timestamp STRING
"""

LOG_POSITION_COLUMNS = ("topic", "record_partition", "record_offset")
# Sort columns that order the records of an event from earliest to latest.
RECORD_ORDER = ("record_timestamp", *LOG_POSITION_COLUMNS)

_NUMERIC_FIELDS = ("tokens_used", "cost_usd", "latency_ms")


def parse_events(records: DataFrame, schema: str = EVENT_FIELDS) -> DataFrame:
    """Parse each record into a row with its JSON fields, log position, event timestamp and event date.

    No records are dropped. Unparseable values become null.
    """
    return _flatten_event(_with_parsed_event(records, schema))


def usable_events(records: DataFrame) -> DataFrame:
    """Return the ``parse_events`` output for valid records only."""
    return _flatten_event(_with_error_reason(records).filter(isnull("reason")))


def faulty_records(records: DataFrame) -> DataFrame:
    """Return the raw records rejected by ``usable_events``, with the first validation error in ``reason``."""
    invalid_records = _with_error_reason(records).dropna(subset=["reason"])
    return invalid_records.select(
        *LOG_POSITION_COLUMNS, "record_timestamp", "record_value", "reason"
    )


def get_latest_records(events: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ``event_id``. Batch only."""
    return greatest_per_key(
        events.dropna(subset=["event_id"]), ["event_id"], RECORD_ORDER
    )


def _with_parsed_event(records: DataFrame, schema: str) -> DataFrame:
    return with_parsed_json(
        records, "event", try_validate_utf8(col("record_value").cast("string")), schema
    )


def _flatten_event(parsed: DataFrame) -> DataFrame:
    event_timestamp = read_instant(col("event.timestamp")).alias("event_timestamp")
    flattened = parsed.select(
        "event.*", "record_timestamp", *LOG_POSITION_COLUMNS, event_timestamp
    )
    return with_event_date(flattened.withColumnRenamed("timestamp", "timestamp_text"))


def _with_error_reason(records: DataFrame) -> DataFrame:
    # A field parsed as a string is null only if the JSON has no value for it, which separates type errors from
    # missing values. This second parse only runs for records in which a numeric field parsed as null.
    as_text = from_json(
        col("record_value").cast("string"),
        ", ".join(f"{name} STRING" for name in _NUMERIC_FIELDS),
    )
    reason = when(isnull("record_value"), "null_value").when(
        isnull("event"), "not_json"
    )
    reason = reason.when(isnull("event.event_id"), "no_event_id")
    for name in _NUMERIC_FIELDS:
        reason = reason.when(
            isnull(f"event.{name}") & as_text[name].isNotNull(), "wrong_type"
        )
    reason = reason.when(read_instant(col("event.timestamp")).isNull(), "bad_timestamp")
    return _with_parsed_event(records, EVENT_FIELDS).withColumn("reason", reason)
