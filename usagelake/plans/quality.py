"""Jobs that run data quality checks and apply failure policies."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from usagelake.concurrency import parallel_map, run_concurrently
from usagelake.defaults import AS_OF
from usagelake.models import events, metrics, rules
from usagelake.models.dimensions import user_dimension
from usagelake.models.star_reports import find_unknown_members
from usagelake.operators.cleaning import clean
from usagelake.operators.expectations import (
    Expectation,
    ValidationResult,
    FailurePolicy,
    QualityError,
    enforce,
    validate,
)
from usagelake.operators.joins import union_all
from usagelake.operators.row_rules import count_violations, passes_all_rules
from usagelake.plans.upstream import (
    get_model_members,
    get_staged_events,
    get_staged_users,
    get_user_ids,
)
from usagelake.sources.inputs import read_input
from usagelake.storage import materialize
from usagelake.tables import gold, silver
from usagelake.tables.constraints import not_null
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.spec import TableSpec
from usagelake.tables.table import Table

log = logging.getLogger(__name__)


def validate_and_publish(
    table: Table,
    df: DataFrame,
    expectations: Sequence[Expectation],
    policy: FailurePolicy | str = FailurePolicy.WARN,
) -> ValidationResult:
    """Overwrite a table with the rows the policy accepts. If it rejects the batch, raise before writing anything."""
    accepted_df, result = enforce(df, expectations, policy)
    table.overwrite(accepted_df)
    return result


def run_data_test(name: str, failures_df: DataFrame, fail: bool = False) -> DataFrame:
    """Run a data test that passes if ``failures_df`` is empty, report the outcome, and return the failing rows."""
    failures_df = materialize(failures_df)
    if failure_count := failures_df.count():
        _report_failure(f"Data test {name} failed with {failure_count} rows", fail)
    else:
        log.info("Data test %s passed", name)
    return failures_df


def check_tables(
    suites: Mapping[str, tuple[DataFrame, Sequence[Expectation]]], fail: bool = False
) -> DataFrame:
    """Validate each named table against its expectations. All checks run before any failure is reported."""
    report_dfs = (
        validate(*suite).select(lit(name).alias("table_name"), "*")
        for name, suite in suites.items()
    )
    report_df = materialize(union_all(report_dfs))
    failed_checks = [
        f"{row.expectation_type} on {row.table_name}.{row.column_name} ({row.unexpected_count} rows)"
        for row in report_df.filter("NOT success").collect()
    ]
    if failed_checks:
        _report_failure(f"Checks failed: {', '.join(failed_checks)}", fail)
    return report_df


def shared_emails(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    fail: bool = False,
) -> DataFrame:
    """Test email uniqueness and return the emails shared by multiple staged users."""
    lake = lake or Lakehouse.scratch(spark)
    return run_data_test(
        "unique email", rules.shared_emails(get_staged_users(lake, data_dir)), fail
    )


def users_without_id(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    fail: bool = False,
) -> DataFrame:
    """Test that user ids are not null and return the staged users that fail."""
    lake = lake or Lakehouse.scratch(spark)
    return run_data_test(
        "user id is not null",
        rules.users_without_id(get_staged_users(lake, data_dir)),
        fail,
    )


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every bronze user row, normalised but not deduplicated, against the user expectations."""
    normalised_df = clean(
        read_input(spark, data_dir, "raw_users"), rules.USER_NORMALISATION_RULES
    )
    return validate(normalised_df, rules.USER_EXPECTATIONS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every bronze event row against the event expectations."""
    return validate(read_input(spark, data_dir, "raw_events"), rules.EVENT_EXPECTATIONS)


def check_event_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze events that violate the silver table's constraints, per ingestion batch."""
    raw_df = read_input(spark, data_dir, "raw_events")
    required_columns = (
        name
        for name in silver.CLEAN_EVENTS.required_columns()
        if name in raw_df.columns
    )
    return count_violations(
        raw_df,
        {**not_null(required_columns), **silver.CLEAN_EVENTS.checks},
        ["_ingestion_batch_id"],
    )


def quarantine_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stage valid events, quarantine the rest with the rules they failed, and return the quarantined rows."""
    lake = lake or Lakehouse.scratch(spark)
    latest_df = materialize(
        events.get_latest_deliveries(read_input(spark, data_dir, "raw_events"))
    )
    _, rejected_df = run_concurrently(
        spark,
        lambda: lake.publish(
            silver.STAGED_EVENTS,
            latest_df.filter(passes_all_rules(events.VALIDITY_RULES)),
        ),
        lambda: lake.publish(
            silver.REJECTED_EVENTS, events.get_rejected_events(latest_df)
        ),
    )
    return rejected_df


def quality_policy_gate(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    policies: Sequence[FailurePolicy] = tuple(FailurePolicy),
) -> DataFrame:
    """Load the bronze events into one sandbox table per failure policy, and report rows read, failed and written."""
    lake = lake or Lakehouse.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_events")

    def apply_policy(policy: FailurePolicy) -> DataFrame:
        target_table = lake.table(
            TableSpec(
                "sandbox", f"events_under_{policy}", f"Events under the {policy} policy"
            )
        )
        target_table.create(raw_df.schema)
        try:
            result, published = (
                validate_and_publish(
                    target_table, raw_df, rules.EVENT_VALUE_EXPECTATIONS, policy
                ),
                True,
            )
        except QualityError as error:
            result, published = error.findings, False
        return target_table.read().agg(
            lit(str(policy)).alias("policy"),
            lit(result.rows_read).cast("bigint").alias("rows_read"),
            lit(result.rows_failed).cast("bigint").alias("rows_failed"),
            count("*").alias("rows_written"),
            lit(published).alias("published"),
        )

    return union_all(parallel_map(spark, apply_policy, policies))


def foreign_key_violations(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the users and models referenced by staged events but missing from their dimensions."""
    lake = lake or Lakehouse.scratch(spark)
    return find_unknown_members(
        get_staged_events(lake, data_dir),
        get_user_ids(lake, data_dir),
        get_model_members(lake, data_dir),
    )


def gold_quality_checks(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
    fail: bool = False,
) -> DataFrame:
    """Check three stored gold tables for missing keys, duplicates and invalid values.

    Tables that do not exist yet are built first.
    """
    lake = lake or Lakehouse.scratch(spark)
    daily_table, hourly_table, users_table = map(
        lake.table, (gold.DAILY_METRICS, gold.MODEL_PERFORMANCE, gold.DIM_USERS)
    )
    builders = {
        daily_table: metrics.daily_by_tenant,
        hourly_table: metrics.hourly_performance,
        users_table: partial(
            user_dimension, get_staged_users(lake, data_dir), as_of=as_of
        ),
    }
    if missing_tables := [table for table in builders if not table.exists()]:
        staged_df = get_staged_events(lake, data_dir, reused=len(missing_tables) > 1)
        parallel_map(
            spark,
            lambda table: table.overwrite(builders[table](staged_df)),
            missing_tables,
        )
    suites = {
        "daily_metrics_tenant": (daily_table.read(), rules.DAILY_METRICS_EXPECTATIONS),
        "model_performance": (
            hourly_table.read(),
            rules.MODEL_PERFORMANCE_EXPECTATIONS,
        ),
        "dim_users": (users_table.read(), rules.DIM_USERS_EXPECTATIONS),
    }
    return check_tables(suites, fail).drop("null_count")


def _report_failure(message: str, fail: bool) -> None:
    if fail:
        raise QualityError(message)
    log.warning(message)
