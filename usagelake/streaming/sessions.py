"""Streaming sessionization of user activity.

Spark's session windows emit a session only after the watermark closes it, and drop records that arrive later.
This module uses the gold table as its state instead: open sessions are visible immediately, and a late record can
extend or merge sessions of any age.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from usagelake.functions.dates import in_utc, utc_date
from usagelake.functions.usage import count_events, is_usage_event
from usagelake.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_intervals,
    merge_intervals,
)
from usagelake.sources.message_log import ArchivedLog, MessageLog
from usagelake.storage import materialize
from usagelake.streaming.events import read_event_stream
from usagelake.streaming.journal import BatchJournal
from usagelake.streaming.sinks import (
    CATCH_UP,
    KEEP_RUNNING,
    StreamOptions,
    start_foreach_batch,
    await_and_read,
)
from usagelake.tables import gold
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.merging import merge
from usagelake.tables.table import Table

_MEASURES = ("records_in_session", "error_count", "tokens_in_session")
# A session changes only by gaining records or closing, so these columns distinguish its old and new versions.
_STATE_COLUMNS = (
    "user_id",
    "session_start",
    "session_end",
    "records_in_session",
    "end_date",
)


def start_sessions(
    log: MessageLog,
    table: Table,
    options: StreamOptions = KEEP_RUNNING,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain one row per user session, splitting on inactivity longer than ``gap`` in record time.

    Open sessions have their own partition. Each micro-batch rewrites it and appends newly closed sessions to their
    date partitions, so cost scales with traffic. A date partition is rewritten only when a late record affects a
    closed session.

    Reprocessing a batch would double-count its records. Its changes are therefore journaled before the merge, so a
    retried batch merges the same changes.
    """
    journal = BatchJournal(table.spark, f"{options.checkpoint(table)}/changes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = journal.computed_once(
            batch_id, lambda: compute_session_changes(table.read(), batch_df, gap)
        )
        merge(table, changes_df, _STATE_COLUMNS, keep=col("change") > 0)

    usage_df = (
        read_event_stream(log).filter(is_usage_event()).dropna(subset=["user_id"])
    )
    records_df = usage_df.select(
        "user_id", "record_timestamp", "event_type", "tokens_used"
    )
    return start_foreach_batch(table, records_df, process_batch, options)


def compute_session_changes(
    existing_df: DataFrame, records_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the session changelog for new records: ``change`` is 1 for rows to insert and -1 for rows to delete."""
    measures = count("*"), count_events("error"), F.sum("tokens_used")
    agg_exprs = (measure.alias(name) for measure, name in zip(measures, _MEASURES))
    intervals_df = materialize(
        aggregate_activity_intervals(
            records_df, "user_id", "record_timestamp", gap, *agg_exprs
        )
    )
    existing_df = existing_df.select(*intervals_df.columns, "end_date")
    earliest, latest = map(
        in_utc, intervals_df.agg(F.min("session_start"), F.max("session_end")).first()
    )
    if earliest is None:
        return existing_df.limit(0).withColumn("change", lit(1))

    session_end = col("session_end")
    open_df = existing_df.filter(isnull("end_date"))
    candidates_df = existing_df.filter(
        (col("end_date") >= (earliest - gap).date()) & (session_end >= earliest - gap)
    )
    before_df = open_df.union(candidates_df.join(intervals_df, "user_id", "left_semi"))
    totals = (F.sum(name).alias(name) for name in _MEASURES)
    merged_df = merge_intervals(
        before_df.drop("end_date").union(intervals_df), "user_id", gap, *totals
    )
    stream_time = max(
        latest, in_utc(open_df.agg(F.max(session_end)).first()[0]) or latest
    )
    after_df = merged_df.withColumn(
        "end_date", when(session_end < stream_time - gap, utc_date(session_end))
    )

    changes_df = after_df.withColumn("change", lit(1)).unionByName(
        before_df.withColumn("change", lit(-1))
    )
    return (
        changes_df.groupBy(*existing_df.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Stream the log into each user's activity sessions, including those still open."""
    table = (lake or Lakehouse.scratch(spark)).table(gold.STREAM_SESSIONS)
    query = start_sessions(
        ArchivedLog.among_inputs(spark, data_dir), table, CATCH_UP, gap
    )
    return await_and_read(table, query)
