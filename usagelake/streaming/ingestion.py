"""Streaming ingestion from the message log and the landing directory into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from usagelake.models.log_records import (
    EVENT_FIELDS,
    EVENT_TOPICS,
    faulty_records,
    parse_events,
    usable_events,
)
from usagelake.sources import json_lines
from usagelake.sources.files import with_file_path
from usagelake.sources.message_log import ArchivedLog, MessageLog
from usagelake.storage import materialize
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
from usagelake.tables import bronze
from usagelake.tables.evolution import append_with_schema_evolution
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.loads import roll_back_to_mark
from usagelake.tables.table import Table

# The fields parsed by each schema version of the event stream.
EVENT_FIELDS_BY_VERSION = {
    1: EVENT_FIELDS,
    2: f"{EVENT_FIELDS}, region STRING, amount DOUBLE, currency STRING",
}

# Names both the column holding each row's batch id and the table tag holding the last started batch id.
_BATCH_COLUMN = "load_batch"


def start_events(
    log: MessageLog,
    table: Table,
    options: StreamOptions = KEEP_RUNNING,
    version: int = 1,
) -> StreamingQuery:
    """Parse and append every record of the event topics, with its log position and ``schema_version``.

    Restarting with a later version adds the new columns to the table. Existing records are not reprocessed.
    """
    parsed_df = parse_events(
        log.subscribe(EVENT_TOPICS), EVENT_FIELDS_BY_VERSION[version]
    )
    return append_stream(
        table, parsed_df.withColumn("schema_version", lit(version)), options
    )


def start_sorting(
    log: MessageLog,
    good: Table,
    quarantine: Table,
    options: StreamOptions = KEEP_RUNNING,
) -> list[StreamingQuery]:
    """Route valid records to ``good`` and invalid ones to ``quarantine``, using separate queries and checkpoints."""
    records_df = log.subscribe(EVENT_TOPICS)
    return [
        append_stream(good, usable_events(records_df), options),
        append_stream(quarantine, faulty_records(records_df), options),
    ]


def start_landing(
    landing_dir: str, table: Table, options: StreamOptions = KEEP_RUNNING
) -> StreamingQuery:
    """Ingest each JSON Lines file in the landing directory and its subdirectories exactly once.

    The saved schema is reused and evolves when new files add fields or widen types. Each row also keeps its
    ``raw_line`` and its batch id, which is used to roll back an interrupted batch before it is retried.
    """
    spark = table.spark
    schema_dir = table.lake.schema_folder(table.spec)

    def parse_batch(
        batch_df: DataFrame, batch_id: int, schema: StructType
    ) -> DataFrame:
        tagged_df = batch_df.withColumns(
            {"raw_line": col("value"), _BATCH_COLUMN: lit(batch_id).cast("long")}
        )
        return json_lines.parse_lines(
            tagged_df, "value", schema, table.read().columns if table.exists() else ()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_schema = json_lines.stored_schema(spark, schema_dir)
        schema = json_lines.infer_schema(batch_df, "value", saved_schema)
        if schema != saved_schema:
            json_lines.save_schema(spark, schema_dir, schema)
        if table.tags().get(_BATCH_COLUMN) == str(batch_id):
            roll_back_to_mark(table, _BATCH_COLUMN, str(batch_id - 1))
        table.set_tags(**{_BATCH_COLUMN: str(batch_id)})
        append_with_schema_evolution(table, parse_batch(batch_df, batch_id, schema))

    lines_df = with_file_path(
        spark.readStream.text(landing_dir, recursiveFileLookup=True)
    )
    require_no_preexisting_rows(table, options)
    ensure_target_table(table, parse_batch(lines_df, 0, StructType()), options)
    return start_foreach_batch(table, lines_df, process_batch, options)


def select_landed_calls(landed_df: DataFrame) -> DataFrame:
    """Select the expected gateway call fields from a table written by ``start_landing``."""
    return json_lines.select_fields(
        landed_df.withColumn("is_corrupt", isnotnull("corrupt_line")),
        """call_id STRING, user_id STRING, model STRING, endpoint STRING, status_code BIGINT,
        latency_ms BIGINT, called_at STRING, is_corrupt BOOLEAN""",
    )


def audit_offsets(records_df: DataFrame) -> DataFrame:
    """Summarize the ingested offsets per topic partition. More records than distinct offsets indicates duplicates."""
    return records_df.groupBy("topic", "record_partition").agg(
        count("*").alias("records"),
        count_distinct("record_offset").alias("distinct_offsets"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
    )


def catch_up_and_audit(
    log: MessageLog,
    table: Table,
    checkpoint_root: str,
    previous_audit_df: DataFrame | None = None,
) -> DataFrame:
    """Resume the event stream, process all available records and audit the table's offsets.

    Given the previous run's audit, the result also counts the records each run added, in ``run1_records`` and so on.
    """
    query = start_events(
        log, table, StreamOptions(interval=None, progress_folder=checkpoint_root)
    )
    audit_df = audit_offsets(await_and_read(table, query))
    run_columns = (
        []
        if previous_audit_df is None
        else [name for name in previous_audit_df.columns if name.endswith("_records")]
    )
    if run_columns:
        join_keys = ["topic", "record_partition"]
        audit_df = audit_df.join(
            previous_audit_df.select(*join_keys, *run_columns), join_keys, "left"
        ).fillna(0, run_columns)
    added_count = col("records") - sum(map(col, run_columns))
    return materialize(
        audit_df.withColumn(f"run{len(run_columns) + 1}_records", added_count)
    )


def stream_bronze_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the three event topics into bronze as parsed records with their log positions."""
    table = (lake or Lakehouse.scratch(spark)).table(bronze.STREAM_EVENTS)
    query = start_events(ArchivedLog.among_inputs(spark, data_dir), table, CATCH_UP)
    return await_and_read(table, query).drop("schema_version")


def stream_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream valid records into bronze, quarantine the rest and return the quarantined records."""
    lake = lake or Lakehouse.scratch(spark)
    valid_table = lake.table(bronze.USABLE_EVENTS)
    quarantine_table = lake.table(bronze.FAULTY_RECORDS)
    queries = start_sorting(
        ArchivedLog.among_inputs(spark, data_dir),
        valid_table,
        quarantine_table,
        CATCH_UP,
    )
    return await_and_read(quarantine_table, *queries)
