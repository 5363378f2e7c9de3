"""Helpers for starting and awaiting streaming queries that write to lakehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from usagelake import storage
from usagelake.session import TIMESTAMP_PUSHDOWN_CONF, SMALL_PARTITIONS_CONF, unless_set
from usagelake.tables.maintenance import tidy
from usagelake.tables.retention import RETENTION
from usagelake.tables.table import STREAM_WRITER, Table


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, checkpoint and maintenance settings for a streaming query.

    Attributes:
        interval: processing-time trigger interval. With ``None`` the query processes all available data and stops.
        progress_folder: checkpoint root, with one subdirectory per table. Defaults to a path in the lakehouse.
        tidy_every: number of micro-batches after which a ``foreachBatch`` query compacts and expires files.
        retention: how long such a query retains replaced files.
    """

    interval: str | None = "30 seconds"
    progress_folder: str | None = None
    tidy_every: int = 120
    retention: timedelta = RETENTION

    def checkpoint(self, table: Table) -> str:
        return f"{self.progress_folder or table.lake.path('progress')}/{table.label}"


KEEP_RUNNING = StreamOptions()
CATCH_UP = StreamOptions(interval=None)


def ensure_target_table(table: Table, df: DataFrame, options: StreamOptions) -> None:
    """Create the target table for ``df`` if it is missing. Raise if a checkpoint exists without the table."""
    if table.exists():
        return
    if storage.exists(table.spark, options.checkpoint(table)):
        raise RuntimeError(
            f"The stream has progress in {options.checkpoint(table)}, but the catalog lacks {table.label}. "
            "Resuming would skip the records already read. Restore the table or choose another progress folder."
        )
    table.create(table.spec.declared or table.with_generated(df).schema)


def require_no_preexisting_rows(table: Table, options: StreamOptions) -> None:
    """Raise if the table has rows but no checkpoint. Needed by queries that track rows by state or batch id."""
    if (
        table.exists()
        and not storage.exists(table.spark, options.checkpoint(table))
        and not table.read().isEmpty()
    ):
        raise RuntimeError(
            f"{table.label} has rows, but {options.checkpoint(table)} has no progress to go with them. "
            "Restore the progress folder or start with an empty table."
        )


def append_stream(
    table: Table, df: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a table exactly once, adding any missing columns to the table.

    Spark's file sink records each committed batch in a metadata log in the table directory, and readers see only
    committed files. Retrying an interrupted batch therefore does not create duplicates.
    """
    df = table.conform(df)
    ensure_target_table(table, df, options)
    table.add_columns(df.schema)
    table.set_tags(written_by=STREAM_WRITER)
    partition_column = table.spec.partition_by
    writer = _build_stream_writer(
        table,
        df.hint("rebalance", partition_column) if partition_column else df,
        options,
    )
    with unless_set(table.spark, TIMESTAMP_PUSHDOWN_CONF | SMALL_PARTITIONS_CONF):
        return writer.toTable(
            table.name, "parquet", "append", partitionBy=partition_column
        )


def start_foreach_batch(
    table: Table,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    options: StreamOptions,
    output_mode: str = "append",
    also_written: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``process_batch``, which must be idempotent."""

    def process_with_maintenance(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % options.tidy_every == 0:
            for target in (table, *also_written):
                tidy(target, options.retention)

    ensure_target_table(table, df, options)
    return (
        _build_stream_writer(table, df, options)
        .outputMode(output_mode)
        .foreachBatch(process_with_maintenance)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def await_and_read(table: Table, *queries: StreamingQuery) -> DataFrame:
    """Wait for the queries to terminate, then read the table without its audit timestamp and partition columns."""
    await_streams(*queries)
    table.refresh()
    return table.read_unstamped().drop(*filter(None, [table.spec.partition_by]))


def _build_stream_writer(
    table: Table, df: DataFrame, options: StreamOptions
) -> DataStreamWriter:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.queryName(table.lake.prefix + table.label).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", options.checkpoint(table))
