"""Full-refresh jobs for the silver layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from usagelake.models import events, rules, users
from usagelake.models.dimensions import user_lookup
from usagelake.operators.cleaning import CleaningRule, clean
from usagelake.operators.expectations import (
    Expectation,
    ValidationResult,
    FailurePolicy,
    enforce,
)
from usagelake.operators.surrogate_keys import with_surrogate_keys
from usagelake.plans.upstream import (
    get_keyed_users,
    get_staged_events,
    get_staged_users,
)
from usagelake.sources.inputs import read_input
from usagelake.storage import materialize
from usagelake.tables import silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefinementResult:
    """Row counts and validation results from ``refine``. Validation runs on the cleaned rows."""

    rows_read: int
    rows_written: int
    findings: ValidationResult


def refine(
    source_df: DataFrame,
    source_name: str,
    target: Table,
    cleaning_rules: Sequence[CleaningRule],
    expectations: Sequence[Expectation],
    policy: FailurePolicy | str = FailurePolicy.WARN,
) -> RefinementResult:
    """Clean and validate a bronze table, then overwrite the silver target with evenly sized files.

    The cleaned rows are materialized so that validation and the write see exactly the same data.
    """
    accepted_df, validation_result = enforce(
        materialize(clean(source_df, cleaning_rules)), expectations, policy
    )
    lineage_columns = {
        "_transform_timestamp": current_timestamp(),
        "_source_table": lit(source_name),
    }
    rows_written = target.overwrite(
        accepted_df.hint("rebalance").withColumns(lineage_columns)
    )
    result = RefinementResult(source_df.count(), rows_written, validation_result)
    log.info(
        "Refined %d rows of %s into %d rows of %s",
        result.rows_read,
        source_name,
        rows_written,
        target.label,
    )
    return result


def bronze_to_silver_users(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    policy: FailurePolicy = FailurePolicy.WARN,
) -> DataFrame:
    """Clean and validate bronze users with the standard rules, and write one row per email."""
    target = (lake or Lakehouse.scratch(spark)).table(silver.USERS)
    source_df = read_input(spark, data_dir, "raw_users")
    refine(
        source_df,
        "bronze.raw_users",
        target,
        rules.USER_CLEANING_RULES,
        rules.USER_EXPECTATIONS,
        policy,
    )
    return target.read().select(*users.STAGED_COLUMNS)


def clean_billing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bronze invoices with normalized codes and amounts in cents."""
    return clean(
        read_input(spark, data_dir, "raw_billing"), rules.INVOICE_CLEANING_RULES
    )


def stg_events(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the most recently ingested record for each event, if it is valid, partitioned by day."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        silver.STAGED_EVENTS, events.staged(read_input(spark, data_dir, "raw_events"))
    )


def stg_users(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Normalize and publish the latest version of each user."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        silver.STAGED_USERS, users.staged(read_input(spark, data_dir, "raw_users"))
    )


def silver_events_keyed(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the staged events that satisfy the clean events table's constraints, with user surrogate keys."""
    lake = lake or Lakehouse.scratch(spark)
    valid_df = get_staged_events(lake, data_dir).dropna(
        subset=["event_id", "model", "event_timestamp"]
    )
    keyed_df = with_surrogate_keys(
        valid_df, {"user_key": user_lookup(get_keyed_users(lake, data_dir))}
    ).select(
        *valid_df.drop("session_id", "tenant_id", "_ingest_timestamp").columns,
        "user_key",
        "_ingest_timestamp",
        lit("bronze.raw_events").alias("_source_table"),
    )
    return lake.publish(silver.CLEAN_EVENTS, keyed_df)


def silver_users_keyed(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the constrained users table with unique emails, surrogate keys and an email hash for joins."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        silver.CLEAN_USERS, users.deduplicate_by_email(get_staged_users(lake, data_dir))
    )


def user_snapshot_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish user profile history with validity periods (SCD Type 2) for point-in-time reporting."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        silver.USER_HISTORY,
        users.build_profile_history(read_input(spark, data_dir, "raw_users")),
    )
