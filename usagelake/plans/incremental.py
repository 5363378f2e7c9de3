"""Incremental loads for silver and gold tables.

The helpers at the top each apply a single load to a table. The jobs below them replay historical deliveries with
one load per period. Every load strategy maintains the same table that the marts read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull

from usagelake.defaults import LOAD_CUTOFFS
from usagelake.functions.dates import DAY, utc_midnight
from usagelake.models import events, metrics, users
from usagelake.operators.dedup import first_per_key
from usagelake.operators.joins import null_safe_join
from usagelake.operators.row_rules import passes_all_rules
from usagelake.sources.deliveries import LoadRun, build_load_runs
from usagelake.sources.inputs import read_input
from usagelake.storage import materialize
from usagelake.tables import gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.loads import assign_surrogate_keys, high_water_mark
from usagelake.tables.merging import MergePlan, merge, prepare_merge
from usagelake.tables.table import Table

LOOKBACK = timedelta(days=7)


def append_newer_events(table: Table, raw: DataFrame, run: LoadRun) -> int:
    """Append staged events with a timestamp after the table's high-water mark.

    This is the cheapest load strategy, but it misses late-arriving events and corrections;
    ``incremental_drift_report`` shows how many.
    """
    with high_water_mark(table, "event_timestamp") as watermark:
        if watermark is None:
            return table.overwrite(run.mark(events.staged(raw)))
        return table.append(
            run.mark(
                events.stage_matching_events(raw, col("event_timestamp") > watermark)
            )
        )


def merge_recent_events(
    table: Table, raw: DataFrame, run: LoadRun, lookback: timedelta = LOOKBACK
) -> int:
    """Upsert staged events with a timestamp after the table's high-water mark minus ``lookback``."""
    watermark = table.greatest("event_timestamp")
    recent_df = (
        events.stage_matching_events(raw, col("event_timestamp") > watermark - lookback)
        if watermark
        else events.staged(raw)
    )
    return merge(table, run.mark(recent_df), ["event_id"])


def prepare_event_merge(table: Table, latest_df: DataFrame) -> MergePlan:
    """Plan a merge of the latest event deliveries that upserts valid events and deletes invalidated ones."""
    return prepare_merge(
        table, latest_df, ["event_id"], keep=passes_all_rules(events.VALIDITY_RULES)
    )


def merge_event_deliveries(table: Table, delivered: DataFrame, run: LoadRun) -> int:
    """Merge the deliveries received since the last run. The result matches a full rebuild."""
    latest_df = run.mark(events.get_latest_deliveries(delivered))
    return merge(
        table, latest_df, ["event_id"], keep=passes_all_rules(events.VALIDITY_RULES)
    )


def merge_user_deliveries(table: Table, delivered: DataFrame, run: LoadRun) -> int:
    """Insert new users, and update existing ones only when the incoming version is higher.

    Each side has one row per user, so a union followed by deduplication merges them in one shuffle. Users
    written by a full load are assigned to run 0.
    """
    key = ["user_id"]
    versions_df = run.mark(
        run.mark(users.staged(delivered, with_rank=True), "inserted_run"), "updated_run"
    )
    if table.exists():
        existing_df = table.read()
        if "_version" not in existing_df.columns:
            existing_df = users.with_fallback_version(existing_df).withColumns(
                {"inserted_run": lit(0), "updated_run": lit(0)}
            )
        candidates_df = existing_df.unionByName(table.with_generated(versions_df))
        candidates_df = candidates_df.withColumn(
            "inserted_run", F.min("inserted_run").over(Window.partitionBy(*key))
        )
        versions_df = first_per_key(
            candidates_df, key, [desc("_version"), "updated_run"]
        )
    return table.overwrite(versions_df)


def backfill_events(
    table: Table, raw: DataFrame, first_day: date, last_day: date
) -> int:
    """Rebuild the partitions from ``first_day`` to ``last_day`` inclusive, leaving all others untouched."""
    if last_day < first_day:
        raise ValueError(f"The range from {first_day} to {last_day} has no days.")
    partition_dates = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    event_time = col("event_timestamp")
    in_range = (event_time >= utc_midnight(first_day)) & (
        event_time < utc_midnight(last_day + DAY)
    )
    return table.replace_partitions(
        events.stage_matching_events(raw, in_range), partition_dates
    )


def refresh_metrics(
    events_table: Table, metrics_table: Table, delivered: DataFrame
) -> None:
    """Apply new deliveries to the staged events and to their daily metrics, both partitioned by day.

    Only partitions containing incoming or superseded rows are rewritten. Metrics are written first, so that
    an interrupted refresh can still identify the affected partitions from the superseded rows on retry.
    """
    merge_plan = prepare_event_merge(
        events_table, events.get_latest_deliveries(delivered)
    )
    refreshed_df = metrics.daily_by_tenant(merge_plan.rows)
    if merge_plan.partitions is None:
        metrics_table.overwrite(refreshed_df)
    else:
        metrics_table.replace_partitions(refreshed_df, merge_plan.partitions)
    merge_plan.apply()


def stg_events_incremental(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Stage events incrementally, appending only those after the high-water mark."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_EVENTS)
    raw = read_input(spark, data_dir, "raw_events")
    for run in build_load_runs(cutoffs):
        append_newer_events(table, run.so_far(raw), run)
    return table.read().select(*events.STAGED_COLUMNS, "load_run")


def events_lookback_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Stage events incrementally, capturing late-arriving events and corrections within the lookback window."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_EVENTS)
    raw = read_input(spark, data_dir, "raw_events")
    for run in build_load_runs(cutoffs):
        merge_recent_events(table, run.so_far(raw), run, lookback)
    return table.read().select(*events.STAGED_COLUMNS, "load_run")


def upsert_events(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert each run's deliveries by event id, handling corrections, moves between date partitions and deletes."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_EVENTS)
    raw = read_input(spark, data_dir, "raw_events")
    for run in build_load_runs(cutoffs):
        merge_event_deliveries(table, run.new(raw), run)
    return table.read().select(*events.STAGED_COLUMNS, "load_run")


def stg_users_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert each run's user versions by user id. Stale versions that arrive late are ignored."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_USERS)
    raw = read_input(spark, data_dir, "raw_users")
    for run in build_load_runs(cutoffs):
        merge_user_deliveries(table, run.new(raw), run)
    return table.read().select(*users.STAGED_COLUMNS, "inserted_run", "updated_run")


def stable_user_keys(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Assign surrogate keys to each run's new users, preserving existing keys that facts may reference."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.USER_KEYS)
    raw = read_input(spark, data_dir, "raw_users")
    for run in build_load_runs(cutoffs):
        user_ids_df = run.new(raw).select("user_id").dropna().distinct()
        assign_surrogate_keys(
            table, run.mark(user_ids_df, "assigned_run"), ["user_id"], "user_key"
        )
    return table.read().select("user_id", "user_key", "assigned_run")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    first_day: date = date(2024, 2, 15),
    last_day: date = date(2024, 2, 29),
    loaded_until: date = LOAD_CUTOFFS[-1],
) -> DataFrame:
    """Backfill a date range of the staged events from all deliveries.

    If the table does not exist yet, it is first built from the deliveries before ``loaded_until``.
    """
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_EVENTS)
    raw = read_input(spark, data_dir, "raw_events")
    if not table.exists():
        table.overwrite(events.staged(build_load_runs([loaded_until])[0].new(raw)))
    backfill_events(table, raw, first_day, last_day)
    is_backfilled = col("event_date").between(first_day, last_day).eqNullSafe(True)
    return table.read().select(
        *events.STAGED_COLUMNS, is_backfilled.alias("backfilled")
    )


def refresh_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    since: date = date(2024, 3, 25),
) -> DataFrame:
    """Refresh the daily metrics with deliveries on or after ``since``, rewriting only affected partitions.

    If the staged events or the metrics do not exist yet, both are first built from the earlier deliveries.
    ``previous_events`` is each group's event count before the refresh.
    """
    lake = lake or Lakehouse.scratch(spark)
    events_table = lake.table(silver.STAGED_EVENTS)
    metrics_table = lake.table(gold.DAILY_METRICS)
    raw = read_input(spark, data_dir, "raw_events")
    initial_run, incremental_run = build_load_runs([since])
    if not (events_table.exists() and metrics_table.exists()):
        events_table.overwrite(events.staged(initial_run.new(raw)))
        metrics_table.overwrite(metrics.daily_by_tenant(events_table.read()))

    counts_df = metrics_table.read().select(
        *metrics.TENANT_DAY_GRAIN, col("total_events").alias("previous_events")
    )
    previous_counts_df = materialize(counts_df)
    refresh_metrics(events_table, metrics_table, incremental_run.new(raw))
    columns = metrics.daily_by_tenant(events_table.read()).columns
    comparison_df = null_safe_join(
        metrics_table.read(), previous_counts_df, metrics.TENANT_DAY_GRAIN, "left"
    )
    return comparison_df.select(
        *columns, zeroifnull("previous_events").alias("previous_events")
    )
