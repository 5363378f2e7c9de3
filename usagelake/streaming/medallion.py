"""End-to-end streaming pipeline from the message log and landing directory, through silver, to both gold tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from usagelake.concurrency import run_concurrently
from usagelake.functions.usage import sum_or_zero
from usagelake.locking import exclusive_run
from usagelake.operators.joins import union_all
from usagelake.sources.message_log import MessageLog
from usagelake.storage import materialize
from usagelake.streaming import chain
from usagelake.streaming.ingestion import start_landing
from usagelake.streaming.launch import launch_stream
from usagelake.streaming.sinks import StreamOptions, await_streams
from usagelake.tables import bronze, gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.table import Table

# Maps each job name to its target table and the SQL expressions summed for its event, token and cost totals.
_REPORT_TABLES = {
    "stream_raw_events": (bronze.STREAM_VALUES, ()),
    "stream_landing_api_calls": (bronze.LANDED_API_CALLS, ()),
    "stream_clean_events": (
        silver.STREAM_CLEAN_EVENTS,
        ("1", "tokens_used", "cost_usd"),
    ),
    "stream_daily_metrics": (
        gold.STREAM_DAILY_METRICS,
        ("total_events", "total_tokens", "total_cost"),
    ),
    "stream_user_360": (
        gold.STREAM_USER_360,
        ("total_events", "lifetime_tokens", "lifetime_cost"),
    ),
}
_TOTAL_COLUMNS = ("total_events", "total_tokens", "total_cost")


def update_medallion(
    lake: Lakehouse,
    log: MessageLog,
    landing_dir: str,
    as_of: date,
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Process all available data into the five tables, then stop and report their row counts and totals.

    The streams resume from their checkpoints, so restarting after any interruption neither loses nor duplicates data.
    Silver is not written while gold is computed, so both gold tables reconcile with it. A lock prevents concurrent runs.
    """
    spark = lake.spark
    options = StreamOptions(interval=None, progress_folder=checkpoint_root)
    with exclusive_run(spark, lake.path("locks", "streaming")) as renew_lock:
        landing_query = start_landing(
            landing_dir, lake.table(bronze.LANDED_API_CALLS), options
        )
        try:
            await_streams(*launch_stream("clean", log, lake, options), landing_query)
        finally:
            landing_query.stop()
        renew_lock()
        lake.table(silver.STREAM_CLEAN_EVENTS).refresh()
        run_concurrently(
            spark,
            lambda: chain.publish_daily_metrics(lake),
            lambda: chain.publish_user_360(lake, as_of),
        )
        summaries = (
            _summarize_table(name, lake.table(spec), measures)
            for name, (spec, measures) in _REPORT_TABLES.items()
        )
        return materialize(union_all(summaries))


def combine_restart_reports(
    stop_report_df: DataFrame, final_report_df: DataFrame
) -> DataFrame:
    """Add the row counts of an earlier ``update_medallion`` report to the final one, as ``rows_at_stop``."""
    stop_counts_df = stop_report_df.select(
        "table_name", "layer", col("row_count").alias("rows_at_stop")
    )
    return stop_counts_df.join(final_report_df, ["table_name", "layer"])


def _summarize_table(name: str, table: Table, measures: tuple[str, ...]) -> DataFrame:
    table.refresh()
    return table.read().agg(
        lit(name).alias("table_name"),
        lit(table.tags()["layer"]).alias("layer"),
        count("*").alias("row_count"),
        *(
            sum_or_zero(expr(measure)).alias(column)
            for measure, column in zip(measures, _TOTAL_COLUMNS)
        ),
    )
