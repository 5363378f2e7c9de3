"""Jobs that build the gold marts."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from usagelake.defaults import AS_OF
from usagelake.models import activity, churn, dimensions, metrics, sketches
from usagelake.operators.reports import create_report_df
from usagelake.plans.upstream import get_staged_events, get_staged_users
from usagelake.storage import materialize, generate_unique_name
from usagelake.tables import gold
from usagelake.tables.lakehouse import Lakehouse


def daily_metrics_tenant(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish event, token, latency, cost and user metrics per day, tenant, model and provider."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        gold.DAILY_METRICS, metrics.daily_by_tenant(get_staged_events(lake, data_dir))
    )


def daily_metrics_requests(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the daily request mart, with latency percentiles and distinct user and session counts."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        gold.DAILY_REQUESTS, metrics.daily_requests(get_staged_events(lake, data_dir))
    )


def daily_metrics_model(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Store usage per day and model from the staged events, in the shape of ``stream_daily_metrics``."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        gold.DAILY_MODEL_METRICS,
        metrics.aggregate_daily_by_model(get_staged_events(lake, data_dir)),
    )


def model_performance(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish latency percentiles, tokens and cost per model, provider and hour."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        gold.MODEL_PERFORMANCE,
        metrics.hourly_performance(get_staged_events(lake, data_dir)),
    )


def dim_users(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the user dimension with keys, lifetime usage, activity segment and spending tier."""
    lake = lake or Lakehouse.scratch(spark)
    dim_users_df = dimensions.user_dimension(
        get_staged_users(lake, data_dir), get_staged_events(lake, data_dir), as_of
    )
    return lake.publish(gold.DIM_USERS, dim_users_df)


def user_360(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish lifetime usage and recency per user from staged events, with the same schema as ``stream_user_360``."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        gold.USER_360,
        activity.lifetime_summary(get_staged_events(lake, data_dir), as_of),
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish daily user sketches and use them to estimate daily, weekly and monthly active users."""
    lake = lake or Lakehouse.scratch(spark)
    sketch_df = lake.publish(
        gold.USER_SKETCHES,
        sketches.build_daily_user_sketches(get_staged_events(lake, data_dir)),
    )
    return sketches.estimate_active_users(sketch_df)


def latency_percentile_rollup(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish latency sketches per model and day, and roll them up into daily, monthly and all-time percentiles."""
    lake = lake or Lakehouse.scratch(spark)
    sketch_df = sketches.build_daily_latency_sketches(get_staged_events(lake, data_dir))
    return sketches.roll_up_latency_percentiles(
        lake.publish(gold.LATENCY_SKETCHES, sketch_df)
    )


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    train_at: date = date(2024, 2, 1),
    score_at: date = date(2024, 3, 2),
) -> DataFrame:
    """Train a churn model on the outcomes after ``train_at`` and score every user active before ``score_at``.

    The model is saved to the lakehouse and registered in ``gold.churn_models`` with its evaluation metrics
    at ``score_at``.
    """
    if (score_at - train_at).days < churn.HORIZON_DAYS:
        raise ValueError(
            f"Training outcomes are only known {churn.HORIZON_DAYS} days after {train_at}."
        )
    lake = lake or Lakehouse.scratch(spark)
    examples_df = materialize(
        churn.build_labelled_examples(
            get_staged_events(lake, data_dir), [train_at, score_at]
        )
    )
    training_df, scoring_df = (
        examples_df.filter(col("cutoff") == cutoff) for cutoff in (train_at, score_at)
    )

    training_churn_rate = churn.churn_rate(training_df)
    model = None
    model_path = None
    if training_churn_rate is not None:
        model_path = lake.path("models", "churn", generate_unique_name())
        model = churn.train(training_df, model_path)
    predictions_df = churn.score(model, scoring_df).select(
        "user_id", "days_idle", "risk_score", "churned"
    )
    scores_df = lake.publish(gold.CHURN_SCORES, predictions_df)

    registry_row = (
        model_path,
        train_at,
        score_at,
        *astuple(churn.evaluate(scores_df, training_churn_rate)),
    )
    lake.table(gold.CHURN_MODELS).append(
        create_report_df(spark, [registry_row], gold.CHURN_MODELS.columns)
    )
    return scores_df
