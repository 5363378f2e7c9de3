"""Table maintenance jobs for file layout and statistics. Each job first builds its table if it does not exist."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from usagelake.concurrency import parallel_map
from usagelake.defaults import LOAD_CUTOFFS
from usagelake.models import facts, metrics, users
from usagelake.operators.joins import null_safe_join, union_all
from usagelake.plans.upstream import (
    build_keyed_events,
    metered_events,
    get_staged_events,
    read_or_compute,
    get_keyed_users_and_models,
)
from usagelake.sources.deliveries import build_load_runs
from usagelake.sources.inputs import read_input
from usagelake.storage import materialize
from usagelake.tables import bronze, gold, silver, statistics
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.maintenance import TARGET_FILE_BYTES, cluster, compact, tidy
from usagelake.tables.retention import RETENTION
from usagelake.tables.skipping import (
    FILE_ROWS,
    MIN_SLICES,
    measure_data_skipping,
    overwrite_range_clustered,
)
from usagelake.tables.table import Table

# Maps each job name to its gold table and the two clustering columns that reports filter on.
GOLD_CLUSTERING_SPECS = {
    "daily_metrics_tenant": (gold.DAILY_METRICS, ("event_date", "tenant_id")),
    "model_performance": (gold.MODEL_PERFORMANCE, ("model", "hour")),
    "daily_metrics_requests": (gold.DAILY_REQUESTS, ("event_date", "model")),
    "fact_daily_usage": (gold.FACT_DAILY_USAGE, ("date_key", "model_key")),
    "fact_sessions": (gold.FACT_SESSIONS, ("date_key", "user_key")),
}


def partition_pruned_read(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    first_day: date = date(2024, 3, 25),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Aggregate usage per day and provider over a date range, using partition pruning on the staged events."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_EVENTS)
    if not table.exists():
        table.overwrite(get_staged_events(table.lake, data_dir))
    return metrics.aggregate_daily_by_provider(table.read(), first_day, last_day)


def cluster_events(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    columns: Sequence[str] = ("date_key", "model_key"),
) -> DataFrame:
    """Cluster the event fact table so that a filter on any of the given columns skips most files."""
    table = _get_or_build_event_fact(lake or Lakehouse.scratch(spark), data_dir)
    cluster(table, columns)
    return table.read_unstamped()


def cluster_gold_tables(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    file_rows: int = FILE_ROWS,
    min_slices: int = MIN_SLICES,
) -> DataFrame:
    """Rebuild five gold tables, each range-clustered on two columns, and measure data skipping per column."""
    lake = lake or Lakehouse.scratch(spark)
    metered_df = metered_events(lake, data_dir)
    staged_df = read_or_compute(lake, silver.STAGED_EVENTS, lambda: metered_df)
    user_keys_df, model_keys_df = get_keyed_users_and_models(lake, data_dir)
    builders = {
        "daily_metrics_tenant": lambda: metrics.daily_by_tenant(staged_df),
        "model_performance": lambda: metrics.hourly_performance(staged_df),
        "daily_metrics_requests": lambda: metrics.daily_requests(staged_df),
        "fact_daily_usage": lambda: facts.daily_usage(
            metered_df, user_keys_df, model_keys_df
        ),
        "fact_sessions": lambda: facts.client_sessions(staged_df, user_keys_df),
    }

    def rebuild_and_measure(name: str) -> DataFrame:
        spec, columns = GOLD_CLUSTERING_SPECS[name]
        table = lake.table(spec)
        overwrite_range_clustered(
            table, builders[name](), columns, file_rows, min_slices
        )
        skipping_stats_df = union_all(
            measure_data_skipping(table, column) for column in columns
        )
        return materialize(skipping_stats_df.select(lit(name).alias("table_name"), "*"))

    return union_all(parallel_map(spark, rebuild_and_measure, GOLD_CLUSTERING_SPECS))


def column_statistics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute statistics for all columns of the event fact table and read them back from the catalog."""
    table = _get_or_build_event_fact(lake or Lakehouse.scratch(spark), data_dir)
    statistics.analyze_table(spark, table.name, with_columns=True)
    stats_df = statistics.get_catalog_column_statistics(spark, table.name)
    return stats_df.filter(col("column_name") != table.spec.stamp)


def compact_audit_logs(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Compact the small files left by appends to the audit log, then summarize each daily partition."""
    table = (lake or Lakehouse.scratch(spark)).table(bronze.RAW_AUDIT_LOGS)
    if not table.exists():
        for run in build_load_runs(cutoffs):
            table.append(run.new(read_input(spark, data_dir, "raw_audit_logs")))
    before_df = compact(table, target_file_bytes).selectExpr(
        "log_date", "int(files) AS files_before"
    )
    after_df = (
        table.read()
        .groupBy("log_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("log_id").alias("distinct_logs"),
            F.sum("response_time_ms").alias("total_response_ms"),
            count_distinct("_metadata.file_path").cast("int").alias("files_after"),
        )
    )
    return null_safe_join(after_df, before_df, ["log_date"]).select(
        *after_df.columns[:-1], "files_before", "files_after"
    )


def restage_users(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Rebuild and compact the staged users table, then list its files as in use, retained or expired."""
    table = (lake or Lakehouse.scratch(spark)).table(silver.STAGED_USERS)
    table.overwrite(users.staged(read_input(spark, data_dir, "raw_users")))
    return tidy(table, retention)


def _get_or_build_event_fact(lake: Lakehouse, data_dir: str) -> Table:
    table = lake.table(gold.FACT_EVENTS)
    if not table.exists():
        table.overwrite(build_keyed_events(lake, data_dir))
    return table
