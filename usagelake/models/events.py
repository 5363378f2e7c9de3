"""Usage event staging: deduplicate to the latest delivery of each event, then validate it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from usagelake.functions.dates import in_utc, utc_date
from usagelake.functions.usage import EVENT_TYPES, sum_or_zero
from usagelake.operators.dedup import greatest_per_key_with_tie_flag, greatest_per_key
from usagelake.operators.joins import broadcast_limit, null_safe_semi_join
from usagelake.operators.json_text import with_parsed_json
from usagelake.operators.row_rules import passes_all_rules, unmet_rules
from usagelake.storage import materialize_measured

EVENT_VALUES = (
    "user_id",
    "event_type",
    "model",
    "provider",
    "tokens_used",
    "cost_usd",
    "latency_ms",
    "session_id",
    "tenant_id",
    "event_timestamp",
)
STAGED_COLUMNS = ("event_id", *EVENT_VALUES, "event_date", "_ingest_timestamp")
TOKEN_COUNT_COLUMNS = ("input_tokens", "output_tokens")
# Sort key for the deliveries of an event; the greatest is treated as the latest.
_DELIVERY_ORDER = ("_ingest_timestamp", *EVENT_VALUES)

# Data quality rules that a valid event must pass.
VALIDITY_RULES = {
    "valid_user_id": "user_id IS NOT NULL",
    "valid_event_type": f"event_type IN {EVENT_TYPES}",
    "valid_tokens": "tokens_used >= 0",
    "valid_cost": "cost_usd >= 0",
    "valid_latency": "latency_ms >= 0",
}


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_timestamp"))


def get_latest_deliveries(raw: DataFrame, *kept: str) -> DataFrame:
    """Return the latest delivery of each event, valid or not. Ties within a load go to the greatest values.

    The payload and other extra columns are only read if listed in ``kept``. Those columns are the final tiebreakers.
    """
    latest = greatest_per_key(raw, ["event_id"], [*_DELIVERY_ORDER, *kept])
    return with_event_date(latest).select(*STAGED_COLUMNS, *kept)


def staged(raw: DataFrame, *kept: str) -> DataFrame:
    """Return the events whose latest delivery is valid. The rest are dropped, with no fallback to older deliveries."""
    return get_latest_deliveries(raw, *kept).filter(passes_all_rules(VALIDITY_RULES))


def stage_matching_events(raw: DataFrame, predicate: Column) -> DataFrame:
    """Return the staged events that match ``predicate``, without staging the full history.

    Filtering first would bring back superseded deliveries, so all deliveries of any event with a match are staged.
    A delivery can only be superseded by one at least as recent, so loads before the first match are skipped. Later
    loads are pre-filtered to the matching event ids only if those fit in a broadcast, since a larger join would
    itself shuffle every row that it is meant to eliminate.
    """
    matches = raw.filter(predicate)
    min_ingest_time, id_bytes = matches.agg(
        F.min("_ingest_timestamp"), sum_or_zero(octet_length("event_id"))
    ).first()
    candidates = raw.filter(col("_ingest_timestamp") >= lit(in_utc(min_ingest_time)))
    if id_bytes <= broadcast_limit(raw.sparkSession):
        candidates = null_safe_semi_join(
            candidates,
            materialize_measured(matches.select("event_id").distinct()),
            ["event_id"],
        )
    return staged(candidates).filter(predicate)


def stage_events_with_arrival_time(raw: DataFrame) -> DataFrame:
    """Return the staged events with ``first_delivered``, the time their final values were first ingested."""
    ingest_time_aggs = F.min("_ingest_timestamp").alias("first_delivered"), F.max(
        "_ingest_timestamp"
    ).alias("_ingest_timestamp")
    return staged(
        raw.groupBy("event_id", *EVENT_VALUES).agg(*ingest_time_aggs), "first_delivered"
    )


def metered(raw: DataFrame) -> DataFrame:
    """Materialize the staged events with the input and output token counts parsed from their payloads.

    Payloads can be large, so they are reduced to those two counts before the shuffle. Full payloads are only compared
    for the rare events whose latest deliveries tie on everything else and may have different counts. Such ties are
    detected by event id, so staging needs no additional shuffle.
    """
    deduplicated = greatest_per_key_with_tie_flag(
        with_token_counts(raw), ["event_id"], _DELIVERY_ORDER, TOKEN_COUNT_COLUMNS
    )
    latest = materialize_measured(
        staged(deduplicated, *TOKEN_COUNT_COLUMNS, "disputed")
    )
    resolved_events = latest.filter("NOT disputed").drop("disputed")
    tied_events = latest.filter("disputed")
    if tied_events.isEmpty():
        return resolved_events
    candidates = null_safe_semi_join(
        raw, materialize_measured(tied_events.select("event_id")), ["event_id"]
    )
    return resolved_events.union(
        materialize_measured(with_token_counts(staged(candidates, "payload")))
    )


def get_rejected_events(latest: DataFrame) -> DataFrame:
    """Return the invalid rows from ``get_latest_deliveries``, listing every violated rule in ``failed_rules``."""
    invalid = latest.filter(~passes_all_rules(VALIDITY_RULES).eqNullSafe(True))
    return invalid.drop("event_date").withColumn(
        "failed_rules", unmet_rules(VALIDITY_RULES)
    )


def with_token_counts(events: DataFrame) -> DataFrame:
    """Replace the JSON payload with its integer fields ``input_tokens`` and ``output_tokens``."""
    parsed = with_parsed_json(
        events, "payload", "payload", "input_tokens BIGINT, output_tokens BIGINT"
    )
    return parsed.select("*", "payload.*").drop("payload")
