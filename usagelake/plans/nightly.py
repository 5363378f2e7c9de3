"""The nightly job: ingest API and file data, build silver and gold, and reconcile gold against silver."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from usagelake.concurrency import parallel_map, run_concurrently
from usagelake.defaults import LOAD_CUTOFFS
from usagelake.functions.dates import in_utc
from usagelake.functions.usage import sum_or_zero
from usagelake.locking import LEASE_DURATION, exclusive_run
from usagelake.models import events, metrics, rules
from usagelake.operators.expectations import QualityError
from usagelake.operators.joins import union_all, null_safe_anti_join
from usagelake.operators.reports import create_report_df
from usagelake.plans.incremental import prepare_event_merge
from usagelake.plans.ingestion import load_api_pages
from usagelake.plans.staging import refine
from usagelake.sources.deliveries import delivered_before, build_load_runs
from usagelake.sources.files import read_files
from usagelake.sources.inputs import input_location, read_input
from usagelake.storage import materialize
from usagelake.tables import bronze, gold, silver
from usagelake.tables.day_totals import refresh_day_totals, get_partition_versions
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.loads import load_incremental
from usagelake.tables.table import Table

log = logging.getLogger(__name__)

SOURCES = ("all", "api", "files")

# Watermark tag on the bronze events table: the latest ingest timestamp loaded into silver.
# If the tag is missing, the staged events are fully rebuilt.
_STAGED_UNTIL = "staged_until"

_REPORT_SCHEMA = """table_name STRING, stage INT, row_count BIGINT, total_tokens BIGINT, total_cost DECIMAL(28,6),
    check_passed BOOLEAN"""


class StageFailed(Exception):
    """Raised when a stage of the nightly job fails. Later stages do not run."""


class NightlyJob:
    """A five-stage pipeline. Each stage reads the output of earlier stages and can be rerun after an interruption.

    Args:
        source: the source to ingest: api, files or all. Other sources keep their previously ingested data.
        incremental: append only newer records to bronze, merge them into the silver events, and recompute
            aggregates and totals only for the days that changed. Produces the same tables as a full run.
        until: ingest only data delivered before this date.
        fail_on_mismatch: fail the run instead of logging a warning if gold totals do not match silver.
    """

    def __init__(
        self,
        lake: Lakehouse,
        data_dir: str,
        source: str = "all",
        incremental: bool = False,
        until: date | None = None,
        fail_on_mismatch: bool = False,
    ):
        if source not in SOURCES:
            raise ValueError(
                f"Unknown source {source!r}; the sources are {', '.join(SOURCES)}."
            )
        self.lake = lake
        self.spark = lake.spark
        self.data_dir = data_dir
        self.source = source
        self.incremental = incremental
        self.until = until
        self.fail_on_mismatch = fail_on_mismatch
        self.bronze_users = lake.table(bronze.USERS)
        self.bronze_events = lake.table(bronze.EVENTS)
        self.silver_users = lake.table(silver.USERS)
        self.silver_events = lake.table(silver.STAGED_EVENTS)
        self.daily = lake.table(gold.DAILY_METRICS)
        self.hourly = lake.table(gold.MODEL_PERFORMANCE)
        self.aggregated_days = lake.table(gold.AGGREGATED_DAYS)

    def run(self, lease: timedelta = LEASE_DURATION) -> DataFrame:
        """Run the stages in order, unless another run holds the lock, and return the final stage's report."""
        stages = (
            self.ingest_api,
            self.ingest_files,
            self.build_silver,
            self.build_gold,
            self.check_gold,
        )
        with exclusive_run(
            self.spark, self.lake.path("locks", "nightly"), lease
        ) as renew_lease:
            for stage_number, stage in enumerate(stages, 1):
                renew_lease()
                log.info("Starting stage %d, %s", stage_number, stage.__name__)
                try:
                    report_df = stage()
                except Exception as error:
                    raise StageFailed(
                        f"Stage {stage_number}, {stage.__name__}, failed: {error}"
                    ) from error
        return report_df

    def ingest_api(self) -> None:
        if self.source == "files" and self.bronze_users.exists():
            return
        pages_df = delivered_before(
            read_input(self.spark, self.data_dir, "user_api_pages"),
            self.until,
            "fetched_at",
        )
        load_api_pages(self.bronze_users, pages_df, only_new=self.incremental)

    def ingest_files(self) -> None:
        table_exists = self.bronze_events.exists()
        if table_exists and not self.incremental:
            self.bronze_events.remove_tag(_STAGED_UNTIL)
        if table_exists and self.source == "api":
            return
        raw_df = delivered_before(
            read_files(self.spark, input_location(self.data_dir, "raw_events")),
            self.until,
        )
        if self.incremental:
            load_incremental(
                self.bronze_events,
                raw_df,
                "_ingest_timestamp",
                greatest=self._last_delivery,
            )
        else:
            self.bronze_events.overwrite(raw_df)

    def build_silver(self) -> None:
        users_table = self.bronze_users
        user_rules = (rules.USER_CLEANING_RULES, rules.USER_EXPECTATIONS)
        run_concurrently(
            self.spark,
            lambda: refine(
                users_table.read(), users_table.label, self.silver_users, *user_rules
            ),
            self._stage_events,
        )

    def build_gold(self) -> None:
        """Aggregate the silver partitions whose files changed since the last aggregation, by this or any other job."""
        source_table = self.silver_events
        versions_df = materialize(get_partition_versions(self.silver_events))
        builders = {
            self.daily: metrics.daily_by_tenant,
            self.hourly: metrics.hourly_performance,
        }
        stale_days = None
        if self.incremental and all(
            table.exists() for table in (*builders, self.aggregated_days)
        ):
            version_dfs = versions_df, self.aggregated_days.read()
            diff_dfs = (
                null_safe_anti_join(left, right, versions_df.columns)
                for left, right in (version_dfs, version_dfs[::-1])
            )
            unmatched_partitions = (
                table.partitions.stored() ^ source_table.partitions.stored()
                for table in builders
            )
            stale_days = source_table.partitions.values_in(union_all(diff_dfs)).union(
                *unmatched_partitions
            )

        def refresh_aggregate(table: Table) -> int:
            if stale_days is None:
                return table.overwrite(builders[table](source_table.read()))
            return table.replace_partitions(
                builders[table](
                    source_table.read().filter(
                        source_table.partitions.among(stale_days)
                    )
                ),
                stale_days,
            )

        parallel_map(self.spark, refresh_aggregate, builders)
        self.aggregated_days.overwrite(versions_df)

    def check_gold(self) -> DataFrame:
        """Report row counts and totals per table. Gold passes if its token and cost totals match silver."""
        stage_by_table = {
            self.bronze_users: 1,
            self.bronze_events: 2,
            self.silver_users: 3,
            self.silver_events: 3,
        }
        stage_by_table |= {self.daily: 4, self.hourly: 4}

        def summarize_table(table: Table) -> DataFrame:
            id_columns = lit(table.label).alias("label"), lit(
                stage_by_table[table]
            ).alias("stage")
            if not table.spec.partition_by:
                return table.read().agg(*id_columns, count("*").alias("row_count"))
            sum_exprs = (
                F.sum(measure).alias(measure) for measure in ("tokens", "cost")
            )
            return self._day_totals(table).agg(
                *id_columns, sum_or_zero("row_count").alias("row_count"), *sum_exprs
            )

        summaries = union_all(
            parallel_map(self.spark, summarize_table, stage_by_table)
        ).collect()
        totals = {row.label: (row.tokens, row.cost) for row in summaries}
        expected_totals = totals[self.silver_events.label]
        check_results = {
            table.label: totals[table.label] == expected_totals
            for table in (self.daily, self.hourly)
        }
        if not all(check_results.values()):
            message = f"Gold does not add up to silver; the totals of tokens and cost are {totals}"
            if self.fail_on_mismatch:
                raise QualityError(message)
            log.warning(message)
        return create_report_df(
            self.spark,
            ((*row, check_results.get(row.label)) for row in summaries),
            _REPORT_SCHEMA,
        )

    def _day_totals(self, table: Table) -> DataFrame:
        if table.spec.layer == "gold":
            measures = "sum(total_tokens) AS tokens", "sum(total_cost) AS cost"
        else:
            measures = (
                "sum(tokens_used) AS tokens",
                "sum(cost_usd) AS cost",
                "max(_ingest_timestamp) AS last_delivery",
            )
        return refresh_day_totals(table, "count(*) AS row_count", *measures)

    def _last_delivery(self) -> datetime | None:
        return (
            _get_last_delivery_time(self._day_totals(self.bronze_events))
            if self.bronze_events.exists()
            else None
        )

    def _stage_events(self) -> None:
        source_table = self.bronze_events
        target_table = self.silver_events
        day_totals_df = self._day_totals(source_table)
        watermark_tag = source_table.tags().get(_STAGED_UNTIL)
        if watermark_tag and target_table.exists() and target_table.partitions.count():
            watermark = datetime.fromisoformat(watermark_tag)
            changed_days = source_table.partitions.values_in(
                day_totals_df.filter(col("last_delivery") > watermark)
            )
            new_df = source_table.read().filter(
                source_table.partitions.among(changed_days)
                & (col("_ingest_timestamp") > watermark)
            )
            prepare_event_merge(
                target_table, events.get_latest_deliveries(new_df)
            ).apply()
        else:
            source_table.remove_tag(_STAGED_UNTIL)
            target_table.overwrite(events.staged(source_table.read()))
        if last_delivery := _get_last_delivery_time(day_totals_df):
            source_table.set_tags(**{_STAGED_UNTIL: last_delivery.isoformat()})


def _get_last_delivery_time(day_totals_df: DataFrame) -> datetime | None:
    return in_utc(day_totals_df.agg(F.max("last_delivery")).first()[0])


def run_daily_medallion(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    source: str = "all",
    incremental: bool = False,
    fail: bool = False,
    lease: timedelta = LEASE_DURATION,
) -> DataFrame:
    """Run the nightly job from ingestion through gold reconciliation, and summarize each stage's tables."""
    return NightlyJob(
        lake or Lakehouse.scratch(spark),
        data_dir,
        source,
        incremental,
        fail_on_mismatch=fail,
    ).run(lease)


def catch_up_medallion(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS[-1:],
) -> DataFrame:
    """Backfill with one incremental nightly run per period, and return the final run's report."""
    lake = lake or Lakehouse.scratch(spark)
    for run in build_load_runs(cutoffs):
        report_df = NightlyJob(lake, data_dir, incremental=True, until=run.end).run()
    return report_df
