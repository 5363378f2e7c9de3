"""Cleaning rules, data quality expectations and data tests for the standard tables."""

from pyspark.sql import DataFrame

from usagelake.functions.text import EMAIL_PATTERN
from usagelake.functions.usage import EVENT_TYPES, DEFAULT_TIER, TIER_THRESHOLDS
from usagelake.operators.dedup import find_duplicate_values

USER_NORMALISATION_RULES = (
    {"type": "trim", "column": "email"},
    {"type": "lower", "column": "email"},
    {"type": "trim", "column": "first_name"},
    {"type": "trim", "column": "last_name"},
    {"type": "fillna", "column": "phone", "value": ""},
    {"type": "cast", "column": "age", "target_type": "int"},
    {"type": "cast", "column": "created_at", "target_type": "timestamp"},
)

# Deduplicate by email, keeping the most recently updated row. The other columns are deterministic tie-breakers.
USER_CLEANING_RULES = (
    *USER_NORMALISATION_RULES,
    {
        "type": "deduplicate",
        "subset": ["email"],
        "order_by": [
            *("updated_at", "created_at", "_ingest_timestamp"),
            *("user_id", "first_name", "last_name", "phone", "age", "country"),
        ],
    },
)

USER_EXPECTATIONS = (
    {"type": "not_null", "column": "user_id"},
    {"type": "unique", "column": "email"},
    {"type": "not_null", "column": "email"},
    {"type": "regex", "column": "email", "pattern": EMAIL_PATTERN},
    {"type": "range", "column": "age", "min": 0, "max": 120},
)

INVOICE_CLEANING_RULES = (
    {"type": "dropna", "column": "billing_id"},
    {"type": "trim", "column": "currency"},
    {"type": "upper", "column": "currency"},
    {"type": "trim", "column": "status"},
    {"type": "lower", "column": "status"},
    {"type": "fillna", "column": "status", "value": "unknown"},
    {
        "type": "regex_replace",
        "column": "subscription_id",
        "pattern": " ",
        "replacement": "",
    },
    {"type": "cast", "column": "amount", "target_type": "decimal(18,2)"},
    {"type": "deduplicate"},
)

EVENT_VALUE_EXPECTATIONS = (
    {"type": "in_set", "column": "event_type", "values": EVENT_TYPES},
    {"type": "range", "column": "tokens_used", "min": 0},
    {"type": "range", "column": "cost_usd", "min": 0},
    {"type": "range", "column": "latency_ms", "min": 0},
)

EVENT_EXPECTATIONS = (
    {"type": "not_null", "column": "event_id"},
    {"type": "not_null", "column": "user_id"},
    {"type": "unique", "column": "event_id"},
    {"type": "regex", "column": "model", "pattern": r"\A[a-z0-9.-]+\z"},
    *EVENT_VALUE_EXPECTATIONS,
)

DAILY_METRICS_EXPECTATIONS = (
    {"type": "not_null", "column": "event_date"},
    {"type": "not_null", "column": "tenant_id"},
    {"type": "range", "column": "total_cost", "min": 0},
)

MODEL_PERFORMANCE_EXPECTATIONS = (
    {"type": "not_null", "column": "model"},
    {"type": "range", "column": "max_latency", "min": 0},
)

DIM_USERS_EXPECTATIONS = (
    {"type": "not_null", "column": "user_id"},
    {"type": "unique", "column": "user_key"},
    {"type": "unique", "column": "email"},
    {"type": "in_set", "column": "tier", "values": (*TIER_THRESHOLDS, DEFAULT_TIER)},
)


def shared_emails(users: DataFrame) -> DataFrame:
    return find_duplicate_values(users, "email")


def users_without_id(users: DataFrame) -> DataFrame:
    return users.filter("user_id IS NULL")
