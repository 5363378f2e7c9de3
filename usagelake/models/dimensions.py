"""The user, model and date dimensions of the star schema."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    format_string,
    greatest,
    least,
    lit,
    month,
    quarter,
    size,
    weekofyear,
    when,
    year,
)

from usagelake.functions.dates import date_key, utc_date
from usagelake.functions.usage import (
    activity_segment,
    count_events,
    exact_ratio,
    spending_tier,
)
from usagelake.models.activity import RECENT_DAYS
from usagelake.models.users import with_user_key
from usagelake.operators.dedup import greatest_per_key
from usagelake.operators.numbering import with_row_number
from usagelake.operators.surrogate_keys import DimensionLookup

# The rule-based churn risk reaches 1 after this many idle days.
FULL_RISK_DAYS = 90

_MODEL_ATTRIBUTES = (
    "model_family",
    "context_window",
    "input_cost_per_1k",
    "output_cost_per_1k",
    "is_active",
)


def user_lookup(dim_users: DataFrame) -> DimensionLookup:
    return DimensionLookup(dim_users, {"user_id": "user_id"})


def model_lookup(dim_models: DataFrame) -> DimensionLookup:
    return DimensionLookup(dim_models, {"model": "model_id", "provider": "provider"})


def user_dimension(
    staged_users: DataFrame, events: DataFrame, as_of: date, unique_events: bool = False
) -> DataFrame:
    """Return every staged user with a surrogate key, lifetime usage, activity segment and spending tier.

    Events are aggregated before the join, so both sides have one row per user. For compatibility with
    existing reports, ``days_since_signup`` is the span from first to last activity.

    Set ``unique_events`` if event ids are unique, as they are after a full staging run. This avoids shuffling the ids:
    each task emits one row per user, with small sets of that user's models and active days.
    """
    if unique_events:
        event_count = count("event_id")
        model_count = size(collect_set("model"))
        day_count = size(collect_set("event_date"))
    else:
        # Combined with a distinct count, collect_set would make Spark keep those sets for every event.
        event_count, model_count, day_count = map(
            count_distinct, ("event_id", "model", "event_date")
        )
    usage = events.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_activity"),
        F.max("event_timestamp").alias("last_activity"),
        event_count.alias("lifetime_events"),
        F.sum("tokens_used").alias("lifetime_tokens"),
        F.sum("cost_usd").alias("lifetime_cost"),
        model_count.cast("bigint").alias("models_used"),
        day_count.cast("bigint").alias("active_days"),
    )
    joined = with_user_key(staged_users).join(usage, "user_id", "left")
    last_day = utc_date("last_activity")
    idle_days = datediff(lit(as_of), last_day)
    return joined.fillna(0, ["lifetime_events", "models_used", "active_days"]).select(
        "user_key",
        "user_id",
        "first_name",
        "last_name",
        "email",
        "country",
        col("created_at").alias("signup_date"),
        "first_activity",
        "last_activity",
        datediff(last_day, utc_date("first_activity")).alias("days_since_signup"),
        idle_days.alias("days_since_last_activity"),
        "lifetime_events",
        "lifetime_tokens",
        "lifetime_cost",
        "models_used",
        "active_days",
        activity_segment(idle_days).alias("user_segment"),
        spending_tier(col("lifetime_cost")).alias("tier"),
    )


def user_360(staged_users: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Return lifetime and recent usage, segment, tier and inactivity-based churn risk for users with a non-null id."""
    is_recent = col("event_date").between(
        as_of - timedelta(RECENT_DAYS), as_of - timedelta(1)
    )
    totals = {
        "lifetime_requests": count_events("request"),
        "lifetime_tokens": F.sum("tokens_used"),
        "lifetime_cost_usd": F.sum("cost_usd"),
        "last_30d_requests": count_if(is_recent & (col("event_type") == "request")),
        "last_30d_cost_usd": F.sum(when(is_recent, col("cost_usd"))),
    }
    usage = events.groupBy("user_id").agg(
        F.max("event_date").alias("last_activity_date"),
        *(total.alias(name) for name, total in totals.items()),
    )
    joined = (
        with_user_key(staged_users)
        .dropna(subset=["user_id"])
        .join(usage, "user_id", "left")
    )
    signup_date = utc_date("created_at")
    idle_days = datediff(lit(as_of), "last_activity_date")
    # least() skips nulls, so a user who was never active gets the maximum risk score.
    clamped_idle_days = greatest(least(idle_days, lit(FULL_RISK_DAYS)), lit(0))
    return joined.fillna(0, list(totals)).select(
        "user_key",
        "user_id",
        "email",
        "first_name",
        "last_name",
        "country",
        signup_date.alias("signup_date"),
        datediff(lit(as_of), signup_date).alias("days_since_signup"),
        "lifetime_requests",
        "lifetime_tokens",
        "lifetime_cost_usd",
        "last_activity_date",
        idle_days.alias("days_since_last_activity"),
        "last_30d_requests",
        "last_30d_cost_usd",
        activity_segment(idle_days).alias("user_segment"),
        spending_tier(col("lifetime_cost_usd")).alias("user_tier"),
        exact_ratio(clamped_idle_days, lit(FULL_RISK_DAYS)).alias("risk_score"),
    )


def current_models(catalog: DataFrame) -> DataFrame:
    """Return the latest catalog entry per model and provider, ignoring entries with a null id, name or provider."""
    required_cols = ["model_id", "model_name", "provider"]
    order_cols = ["listed_at", "model_name", *_MODEL_ATTRIBUTES]
    latest = greatest_per_key(
        catalog.dropna(subset=required_cols), ["model_id", "provider"], order_cols
    )
    return latest.select(*required_cols, *_MODEL_ATTRIBUTES)


def model_dimension(catalog: DataFrame) -> DataFrame:
    return with_row_number(
        current_models(catalog), ["model_id", "provider"], "model_key"
    )


def date_dimension(
    rows: DataFrame, time: str, fiscal_start_month: int = 1
) -> DataFrame:
    """Build one row per day for all calendar years from the earliest to the latest timestamp in the ``time`` column.

    A fiscal year is named after the calendar year in which it ends.
    """
    year_range = rows.agg(
        year(utc_date(F.min(time))).alias("first"),
        year(utc_date(F.max(time))).alias("last"),
    )
    years = year_range.selectExpr("explode(sequence(first, last)) AS year")
    days = years.selectExpr(
        "year",
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day",
    )
    day = col("day")
    fiscal_day = add_months(day, (1 - fiscal_start_month) % 12)
    return days.select(
        date_key(day).alias("date_key"),
        day.alias("date_value"),
        "year",
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).alias("week_of_year"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofweek(day).isin(1, 7).alias("is_weekend"),
        (dayofmonth(day) == 1).alias("is_month_start"),
        (day == F.last_day(day)).alias("is_month_end"),
        format_string("FY%d-Q%d", year(fiscal_day), quarter(fiscal_day)).alias(
            "fiscal_quarter"
        ),
    )
