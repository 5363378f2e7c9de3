"""Reports that join fact tables to their dimensions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    trunc,
    when,
)

from usagelake.functions.dates import utc_date
from usagelake.functions.usage import MONEY_TOTAL_TYPE, sum_or_zero
from usagelake.models.dimensions import model_lookup, user_lookup
from usagelake.operators.history import as_of_join
from usagelake.operators.joins import skew_join, union_all
from usagelake.operators.surrogate_keys import UNKNOWN_KEY, find_missing_members


def aggregate_monthly_usage(
    daily_fact: DataFrame, dates: DataFrame, models: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate usage by month, model family and user tier. Unknown dimension members are grouped under null."""
    dimensions_by_key = {
        "date_key": dates.select("date_key", "year", "month", "is_weekend"),
        "model_key": models.select("model_key", "model_family"),
        "user_key": users.select("user_key", "tier"),
    }
    for join_key, dimension in dimensions_by_key.items():
        daily_fact = skew_join(daily_fact, dimension, [join_key])
    return daily_fact.groupBy("year", "month", "model_family", "tier").agg(
        F.sum("total_requests").alias("total_requests"),
        sum_or_zero(when(col("is_weekend"), col("total_requests"))).alias(
            "weekend_requests"
        ),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("total_cost_usd").cast(MONEY_TOTAL_TYPE).alias("total_cost_usd"),
        count_distinct(nullif("user_key", lit(UNKNOWN_KEY))).alias("known_users"),
    )


def aggregate_usage_by_country(events: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate usage by month and the user's profile country, if any, as of the event time.

    Unlike a join to current profiles, the as-of join does not reattribute past usage when a user changes country.
    """
    dated = events.dropna(subset=["event_timestamp"]).select(
        "user_id", "event_timestamp", "tokens_used", "cost_usd"
    )
    enriched = as_of_join(
        dated,
        history.select("user_id", "valid_from", "country"),
        "user_id",
        "event_timestamp",
    )
    return enriched.groupBy(
        trunc(utc_date("event_timestamp"), "month").alias("month_start"), "country"
    ).agg(
        count("*").alias("total_events"),
        F.sum("tokens_used").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost_usd"),
        count_distinct("user_id").alias("unique_users"),
    )


def compute_price_variance(events: DataFrame, models: DataFrame) -> DataFrame:
    """Compare recorded cost with cost at current list prices, by month, model and provider.

    ``events`` must include the payload columns. Tokens are summed before pricing, which is exact and leaves only
    a few rows to join.
    """
    has_token_split = isnotnull("input_tokens") & isnotnull("output_tokens")
    additive_columns = ("cost_usd", "input_tokens", "output_tokens")
    monthly_totals = (
        events.dropna(subset=["event_date"])
        .groupBy(trunc("event_date", "month").alias("month_start"), "model", "provider")
        .agg(
            count("*").alias("total_events"),
            count_if(has_token_split).alias("split_events"),
            *(
                F.sum(when(has_token_split, col(name))).alias(name)
                for name in additive_columns
            ),
        )
    )
    prices = model_lookup(models).members("input_cost_per_1k", "output_cost_per_1k")

    def zero_if_unpriced(value: Column) -> Column:
        has_prices = isnotnull("input_cost_per_1k") & isnotnull("output_cost_per_1k")
        return coalesce(when(has_prices, value), lit(0))

    def cost_in_milli_usd(kind: str) -> Column:
        # Reduce the precision so that Spark preserves the full scale in the sum and product that follow.
        return (
            col(f"{kind}_tokens").cast("decimal(19,0)") * col(f"{kind}_cost_per_1k")
        ).cast("decimal(32,8)")

    at_list_price = (cost_in_milli_usd("input") + cost_in_milli_usd("output")) * lit(
        Decimal("0.001")
    )
    recorded_usd = zero_if_unpriced(col("cost_usd"))
    list_usd = zero_if_unpriced(at_list_price.cast(MONEY_TOTAL_TYPE))
    return monthly_totals.join(prices, ["model", "provider"]).select(
        "month_start",
        "model",
        "provider",
        "total_events",
        zero_if_unpriced(col("split_events")).alias("priced_events"),
        recorded_usd.alias("recorded_usd"),
        list_usd.alias("list_usd"),
        (recorded_usd - list_usd).cast(MONEY_TOTAL_TYPE).alias("variance_usd"),
    )


def find_unknown_members(
    events: DataFrame, users: DataFrame, models: DataFrame
) -> DataFrame:
    """Find users and models referenced by events but missing from the dimensions, with their event count and cost."""
    measures = [
        count("*").alias("event_count"),
        F.sum("cost_usd").alias("total_cost_usd"),
    ]
    lookups = {"user": user_lookup(users), "model": model_lookup(models)}
    return union_all(
        find_missing_members(events, lookup, *measures).withColumn(
            "dimension", lit(name)
        )
        for name, lookup in lookups.items()
    ).select(
        "dimension", "user_id", "model", "provider", "event_count", "total_cost_usd"
    )
