"""Analytical reports on the lakehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from usagelake.concurrency import run_concurrently
from usagelake.defaults import AS_OF
from usagelake.models import (
    activity,
    audit,
    billing,
    dimensions,
    events,
    facts,
    log_records,
    reconciliation,
    star_reports,
    users,
)
from usagelake.plans.incremental import stg_events_incremental
from usagelake.plans.upstream import (
    get_keyed_models,
    get_model_members,
    metered_events,
    get_staged_events,
    get_staged_users,
    read_or_compute,
    get_user_ids,
)
from usagelake.sources.inputs import read_input
from usagelake.tables import gold, silver
from usagelake.tables.lakehouse import Lakehouse


def new_returning_users(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Report daily counts and spend for new and returning users."""
    lake = lake or Lakehouse.scratch(spark)
    return activity.new_and_returning(get_staged_events(lake, data_dir))


def segment_transitions(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    from_date: date = date(2024, 3, 1),
    to_date: date = AS_OF,
) -> DataFrame:
    """Report user transitions between activity segments from one date to another."""
    lake = lake or Lakehouse.scratch(spark)
    return activity.segment_moves(
        get_user_ids(lake, data_dir),
        get_staged_events(lake, data_dir),
        from_date,
        to_date,
    )


def star_monthly_usage(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Aggregate monthly usage by model family and user tier from the daily fact table and its three dimensions."""
    lake = lake or Lakehouse.scratch(spark)
    staged_df = get_staged_events(lake, data_dir)
    raw_df = read_input(spark, data_dir, "raw_events")
    build_user_dimension = partial(
        dimensions.user_dimension, get_staged_users(lake, data_dir), staged_df, AS_OF
    )
    dim_users_df, dim_models_df = run_concurrently(
        spark,
        lambda: read_or_compute(lake, gold.DIM_USERS, build_user_dimension),
        lambda: get_keyed_models(lake, data_dir),
    )
    dim_date_df = read_or_compute(
        lake,
        silver.DIM_DATE,
        lambda: dimensions.date_dimension(raw_df, "event_timestamp"),
    )
    fact_df = read_or_compute(
        lake,
        gold.FACT_DAILY_USAGE,
        lambda: facts.daily_usage(staged_df, dim_users_df, dim_models_df),
    )
    return star_reports.aggregate_monthly_usage(
        fact_df, dim_date_df, dim_models_df, dim_users_df
    )


def usage_as_of_profile(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Aggregate monthly usage by each user's country at event time, using the profile history."""
    lake = lake or Lakehouse.scratch(spark)
    raw_users_df = read_input(spark, data_dir, "raw_users")
    history_df = read_or_compute(
        lake, silver.USER_HISTORY, lambda: users.build_profile_history(raw_users_df)
    )
    return star_reports.aggregate_usage_by_country(
        get_staged_events(lake, data_dir), history_df
    )


def list_price_variance(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compare recorded cost with the cost at current list prices, per month and model."""
    lake = lake or Lakehouse.scratch(spark)
    return star_reports.compute_price_variance(
        metered_events(lake, data_dir), get_model_members(lake, data_dir)
    )


def billing_usage_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Reconcile amounts invoiced in USD against usage cost, per user and month."""
    lake = lake or Lakehouse.scratch(spark)
    invoices_df = billing.current_invoices(read_input(spark, data_dir, "raw_billing"))
    return billing.billed_against_usage(invoices_df, get_staged_events(lake, data_dir))


def incremental_drift_report(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the events that differ between the staging table and a full rebuild.

    Falls back to the output of ``stg_events_incremental`` if the staging table does not exist.
    """
    lake = lake or Lakehouse.scratch(spark)
    staged_df = read_or_compute(
        lake, silver.STAGED_EVENTS, lambda: stg_events_incremental(spark, data_dir)
    )
    return reconciliation.detect_drift(
        staged_df, events.staged(read_input(spark, data_dir, "raw_events"))
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Report the count and cost of late events each lookback window misses, to choose one for incremental loads."""
    return reconciliation.summarize_late_arrivals(
        events.stage_events_with_arrival_time(
            read_input(spark, data_dir, "raw_events")
        ),
        lookbacks,
    )


def stream_batch_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Reconcile streamed events from the message log against batch events from files, per day."""
    lake = lake or Lakehouse.scratch(spark)
    records_df = read_input(spark, data_dir, "stream_records")
    parsed_df = log_records.parse_events(
        records_df.filter(records_df["topic"].isin(*log_records.EVENT_TOPICS))
    )
    streamed_df = read_or_compute(
        lake, silver.LATEST_EVENTS, lambda: log_records.get_latest_records(parsed_df)
    )
    return reconciliation.reconcile_stream_with_batch(
        streamed_df, get_staged_events(lake, data_dir)
    )


def audit_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entries, users, addresses, denied requests, server errors and response time per day and action."""
    return audit.daily_activity(read_input(spark, data_dir, "raw_audit_logs"))


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared emails, to help resolve violations of the unique-email rule."""
    return users.group_linked_accounts(read_input(spark, data_dir, "raw_users"))
