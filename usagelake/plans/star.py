"""Jobs that build the dimension and fact tables of the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from usagelake.defaults import AS_OF
from usagelake.models import dimensions, events, facts, users
from usagelake.operators.sessions import SESSION_GAP
from usagelake.operators.surrogate_keys import dangling_keys, dimension
from usagelake.plans.model_build import DataTest, Model, build, build_report
from usagelake.plans.upstream import (
    build_keyed_events,
    get_keyed_models,
    get_keyed_users,
    metered_events,
    get_staged_events,
    get_staged_users,
    get_keyed_users_and_models,
)
from usagelake.sources.inputs import read_input
from usagelake.tables import gold, silver
from usagelake.tables.lakehouse import Lakehouse

# The dimension each foreign key references, and the foreign keys of each fact table.
DIMENSION_BY_KEY = {
    "date_key": "dim_date",
    "model_key": "dim_models",
    "user_key": "dim_users",
}
FOREIGN_KEYS_BY_FACT = {
    "fact_events": ("date_key", "model_key", "user_key"),
    "fact_daily_usage": ("date_key", "model_key", "user_key"),
    "fact_sessions": ("date_key", "user_key"),
    "agg_hourly_metrics": ("date_key", "model_key"),
}


def dim_models(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish one row per provider and model, with a surrogate key and the latest pricing."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(
        silver.DIM_MODELS,
        dimensions.model_dimension(read_input(spark, data_dir, "model_catalog")),
    )


def dim_date(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Publish a date dimension covering every year the events span."""
    lake = lake or Lakehouse.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_events")
    return lake.publish(
        silver.DIM_DATE,
        dimensions.date_dimension(raw_df, "event_timestamp", fiscal_start_month),
    )


def dim_user_360(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish each user's lifetime and 30-day usage, segment, tier and rule-based churn risk."""
    lake = lake or Lakehouse.scratch(spark)
    user_360_df = dimensions.user_360(
        get_staged_users(lake, data_dir), get_staged_events(lake, data_dir), as_of
    )
    return lake.publish(gold.DIM_USER_360, user_360_df)


def build_dimension(
    spark: SparkSession,
    data_dir: str,
    source: str = "raw_events",
    name: str = "session",
    keys: Sequence[str] = ("session_id",),
    attributes: Sequence[str] = ("user_id", "tenant_id"),
) -> DataFrame:
    """Assign surrogate keys to an input table's distinct natural keys and attributes. Defaults to event sessions."""
    return dimension(read_input(spark, data_dir, source), name, keys, attributes)


def build_fact(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish one fact row per staged event, replacing its date, model and user with dimension keys."""
    lake = lake or Lakehouse.scratch(spark)
    return lake.publish(gold.FACT_EVENTS, build_keyed_events(lake, data_dir))


def fact_daily_usage(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish tokens, cost, latency percentiles and new and returning users per day, model, user and tenant."""
    lake = lake or Lakehouse.scratch(spark)
    df = metered_events(lake, data_dir)
    return lake.publish(
        gold.FACT_DAILY_USAGE,
        facts.daily_usage(df, *get_keyed_users_and_models(lake, data_dir)),
    )


def fact_sessions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish duration, usage, models and errors per session ID."""
    lake = lake or Lakehouse.scratch(spark)
    sessions_df = facts.client_sessions(
        get_staged_events(lake, data_dir), get_keyed_users(lake, data_dir)
    )
    return lake.publish(gold.FACT_SESSIONS, sessions_df)


def fact_sessions_gap(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessions derived from pauses in each user's activity, for when session ids cannot be trusted."""
    lake = lake or Lakehouse.scratch(spark)
    return facts.sessionize_events(get_staged_events(lake, data_dir), gap)


def agg_hourly_metrics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish requests, cost, latency, users and error rate per hour and model."""
    lake = lake or Lakehouse.scratch(spark)
    hourly_df = facts.hourly_usage(
        get_staged_events(lake, data_dir), get_keyed_models(lake, data_dir)
    )
    return lake.publish(gold.HOURLY_METRICS, hourly_df)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
    fail: bool = False,
) -> DataFrame:
    """Build all dimensions and facts from the same staged events, test referential integrity and report each step.

    Rebuilding a dimension reassigns its surrogate keys, so use this job to keep facts and dimensions consistent.
    """
    sources = {
        name: read_input(spark, data_dir, name)
        for name in ("raw_events", "raw_users", "model_catalog")
    }
    gold_model = partial(Model, schema="gold")
    models = [
        Model(silver.METERED_EVENTS, events.metered, ["raw_events"]),
        Model(
            silver.STAGED_EVENTS,
            lambda metered_df: metered_df.select(*events.STAGED_COLUMNS),
            ["metered_events"],
        ),
        Model(silver.STAGED_USERS, users.staged, ["raw_users"]),
        Model(silver.DIM_MODELS, dimensions.model_dimension, ["model_catalog"]),
        Model(
            silver.DIM_DATE,
            partial(dimensions.date_dimension, time="event_timestamp"),
            ["raw_events"],
        ),
        gold_model(
            gold.DIM_USERS,
            partial(dimensions.user_dimension, as_of=as_of),
            ["stg_users", "metered_events"],
        ),
        gold_model(
            gold.DIM_USER_360,
            partial(dimensions.user_360, as_of=as_of),
            ["stg_users", "metered_events"],
        ),
        gold_model(
            gold.FACT_EVENTS,
            facts.event_fact,
            ["metered_events", "dim_users", "dim_models"],
        ),
        gold_model(
            gold.FACT_DAILY_USAGE,
            facts.daily_usage,
            ["metered_events", "dim_users", "dim_models"],
        ),
        gold_model(
            gold.FACT_SESSIONS, facts.client_sessions, ["metered_events", "dim_users"]
        ),
        gold_model(
            gold.HOURLY_METRICS, facts.hourly_usage, ["metered_events", "dim_models"]
        ),
    ]
    tests = [
        DataTest(
            f"{fact}.{key}",
            partial(dangling_keys, key=key),
            [fact, DIMENSION_BY_KEY[key]],
        )
        for fact, foreign_keys in FOREIGN_KEYS_BY_FACT.items()
        for key in foreign_keys
    ]
    return build_report(
        spark, build(lake or Lakehouse.scratch(spark), sources, models, tests), fail
    )
