"""Test the core models on small datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.samples import at, event, make_df, user, values
from usagelake.models import (
    dimensions,
    events,
    facts,
    metrics,
    reconciliation,
    star_reports,
    users,
)
from usagelake.operators.dedup import LARGE_TIE_THRESHOLD


@pytest.fixture
def staged(spark):
    return lambda *rows: events.metered(make_df(spark, "raw_events", *rows))


@pytest.fixture
def models(spark):
    prices = {
        "input_cost_per_1k": Decimal("0.00025"),
        "output_cost_per_1k": Decimal("2"),
    }
    catalog_row = {
        "model_id": "small",
        "model_name": "Small",
        "provider": "north",
        **prices,
    }
    return dimensions.model_dimension(make_df(spark, "model_catalog", catalog_row))


def test_deduplicates_to_latest_delivery_before_filtering_invalid_events(staged):
    staged_df = staged(
        event("corrected", tokens_used=-1),
        event("corrected", delivered="01-12", tokens_used=5),
        event("withdrawn"),
        event("withdrawn", delivered="01-12", event_type="cancelled"),
        event("tied", tokens_used=7),
        event("tied", tokens_used=None),
        event("unmeasured", latency_ms=None),
    )
    assert values(staged_df, "event_id", "tokens_used") == [
        ("corrected", 5),
        ("tied", 7),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "1b", -1])
def test_staging_time_range_excludes_superseded_deliveries(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    raw_df = make_df(
        spark,
        "raw_events",
        *(
            event(event_id)
            for event_id in (None, "repeated", "repeated", "moved out", "withdrawn")
        ),
        event(None, delivered="01-12", tokens_used=5),
        event("moved out", "01-01", "01-12"),
        event("withdrawn", delivered="01-12", user_id=None),
        event("moved in", "01-01", "01-02"),
        event("moved in", delivered="01-12", tokens_used=7),
        event("late", "01-01", "01-12"),
        event("undated", None),
    )
    recent_df = events.stage_matching_events(
        raw_df, col("event_timestamp") > at("01-05")
    )
    assert values(recent_df, "event_id", "tokens_used") == [
        (None, 5),
        ("moved in", 7),
        ("repeated", 10),
    ]
    assert events.stage_matching_events(
        raw_df, col("event_timestamp") > at("02-01")
    ).isEmpty()


def test_dedup_breaks_ties_by_lexicographically_greatest_payload(staged):
    rows = (
        event(event_id, payload=f'{{"input_tokens": {tokens}}}')
        for event_id in (None, "1")
        for tokens in (10, 9)
    )
    assert values(staged(*rows, event("plain")), "event_id", "input_tokens") == [
        (None, 9),
        ("1", 9),
        ("plain", None),
    ]


@pytest.mark.parametrize(
    "copies", [2, LARGE_TIE_THRESHOLD - 1, LARGE_TIE_THRESHOLD, 3 * LARGE_TIE_THRESHOLD]
)
def test_payload_tiebreak_is_independent_of_duplicate_count(spark, copies):
    def make_deliveries(event_id, duplicate_payload, last_payload):
        return [event(event_id, payload=duplicate_payload)] * copies + [
            event(event_id, payload=last_payload)
        ]

    payload_10 = '{"input_tokens": 10}'
    payload_9 = '{"input_tokens": 9}'
    # The truncated payload is a synthetic test case.
    rows = (
        *make_deliveries(None, payload_10, payload_9),
        *make_deliveries("absent", None, payload_10),
        *make_deliveries("alike", payload_10, payload_10),
        *make_deliveries("cut", payload_10, payload_9[:-1]),
        *make_deliveries("superseded", payload_10, payload_9),
        event("superseded", delivered="01-12", payload='{"input_tokens": 1}'),
        *make_deliveries("withdrawn", payload_10, payload_9),
        event("withdrawn", delivered="01-12", user_id=None),
    )
    metered_df = events.metered(make_df(spark, "raw_events", *rows).coalesce(1))
    expected = [
        (None, 9),
        ("absent", 10),
        ("alike", 10),
        ("cut", None),
        ("superseded", 1),
    ]
    assert values(metered_df, "event_id", "input_tokens") == expected


def test_keeps_latest_user_version_when_older_version_arrives_late(spark):
    latest = user(
        "ann",
        "01-09",
        first_name=" aNN  marie",
        email=" Ann@Mail.example",
        phone="(555) 01",
        age=" 42 ",
    )
    users_df = users.staged(
        make_df(spark, "raw_users", latest, user("ann", "01-05", "01-20"), user("ann"))
    )
    assert values(users_df, "first_name", "email", "phone", "age") == [
        ("Ann  Marie", "ann@mail.example", "55501", 42)
    ]


def test_daily_requests_groups_null_tenants_together(staged, many_tasks):
    requests = [
        ("ann", "s1", 10),
        ("ann", "s2", 20),
        ("bob", "s3", 30),
        ("bob", None, 1000),
    ]
    staged_df = staged(
        *(
            event(str(ms), user_id=uid, session_id=sid, latency_ms=ms, tenant_id=None)
            for uid, sid, ms in requests
        ),
        event("answer", event_type="response", tenant_id=None),
    )
    metric_cols = (
        "total_requests",
        "p50_latency_ms",
        "p95_latency_ms",
        "unique_users",
        "unique_sessions",
    )
    assert values(metrics.daily_requests(staged_df), *metric_cols) == [
        (4, 20, 1000, 2, 3)
    ]


def test_users_without_events_get_inactive_segment_and_free_tier(spark, staged):
    users_df = users.staged(
        make_df(spark, "raw_users", user("bob"), user("ann"), user(None))
    )
    usage_df = staged(
        event("1", "01-10 23:59"),
        event("2", "01-11 00:01", cost_usd=Decimal("9.5"), model=None),
    )
    user_dim_df = dimensions.user_dimension(users_df, usage_df, as_of=date(2024, 1, 19))
    assert values(
        user_dim_df,
        "user_key",
        "user_id",
        "models_used",
        "active_days",
        "user_segment",
        "tier",
    ) == [
        (1, None, 0, 0, "inactive", "free"),
        (2, "ann", 1, 2, "recent", "pro"),
        (3, "bob", 0, 0, "inactive", "free"),
    ]


def test_unique_events_counts_match_distinct_counts_and_ignore_nulls(spark, staged):
    users_df = users.staged(
        make_df(spark, "raw_users", *map(user, (None, "ann", "bob", "cat")))
    )
    event_with_nulls = event(None, None, user_id="bob", model=None)
    usage_df = staged(
        event("1"),
        event("1"),
        event("2"),
        event("", "01-09", model=""),
        event_with_nulls,
    )

    def build_user_dim(events_df, unique_events):
        return dimensions.user_dimension(
            users_df, events_df, date(2024, 1, 19), unique_events
        )

    columns = "user_id", "lifetime_events", "models_used", "active_days"
    count_df = build_user_dim(usage_df, True)
    count_distinct_df = build_user_dim(usage_df, False)
    assert values(count_df, *columns) == [
        (None, 0, 0, 0),
        ("ann", 3, 2, 2),
        ("bob", 0, 0, 0),
        ("cat", 0, 0, 0),
    ]
    assert count_df.schema == count_distinct_df.schema and values(count_df) == values(
        count_distinct_df
    )
    assert values(build_user_dim(usage_df.union(usage_df), False), *columns) == values(
        count_df, *columns
    )
    assert values(build_user_dim(staged(), True), *columns[1:]) == [(0, 0, 0)] * 4


def test_daily_usage_groups_unknown_users_under_one_key_but_counts_them_separately(
    spark, staged, models
):
    usage_df = staged(
        event("1", "01-09", user_id="stranger"),
        event("2", user_id="stranger", payload='{"input_tokens": 4}'),
        event("3", user_id="newcomer", payload='{"input_tokens": "4"}'),
        event("4"),
    )
    fact_df = facts.daily_usage(
        usage_df, make_df(spark, "user_key BIGINT, user_id STRING", (1, "ann")), models
    )
    assert values(
        fact_df,
        "date_key",
        "user_key",
        "total_tokens_input",
        "new_users",
        "returning_users",
    ) == [
        (20240109, -1, None, 1, 0),
        (20240110, -1, 4, 1, 1),
        (20240110, 1, None, 1, 0),
    ]


def test_list_prices_are_summed_before_rounding_to_six_decimals(staged, models):
    payload = '{"input_tokens": 1, "output_tokens": 100}'
    usage_df = staged(
        event("1", payload=payload), event("2", payload=payload), event("unpriced")
    )
    rows = values(
        star_reports.compute_price_variance(usage_df, models),
        "total_events",
        "priced_events",
        "list_usd",
    )
    assert rows == [(3, 2, Decimal("0.400001"))]


def test_detect_drift_classifies_each_problem_type(staged):
    stored_df = staged(
        event(None), event("stale"), event("withdrawn"), event("duplicated")
    )
    rebuilt_df = staged(
        event(None, delivered="01-12"),
        event("stale", model=None),
        event("missing"),
        event("duplicated"),
    )
    drift_df = reconciliation.detect_drift(
        stored_df.union(staged(event("duplicated"))), rebuilt_df
    )
    problems = ("duplicated", "missing", "stale", "withdrawn")
    assert values(drift_df, "event_id", "problem") == list(zip(problems, problems))


@pytest.mark.parametrize("event_id", [None, "", "1"])
def test_detect_drift_reports_each_id_once_and_sums_duplicate_costs(spark, event_id):
    def build_df(copies, **overrides):
        return events.with_event_date(
            make_df(spark, "raw_events", *[event(event_id, None, **overrides)] * copies)
        )

    cost = Decimal("0.5")
    assert values(reconciliation.detect_drift(build_df(3), build_df(1))) == [
        (event_id, "duplicated", 3, 3 * cost, cost)
    ]
    assert values(reconciliation.detect_drift(build_df(2), build_df(0))) == [
        (event_id, "withdrawn", 2, 1, 0)
    ]
    assert values(reconciliation.detect_drift(build_df(0), build_df(1))) == [
        (event_id, "missing", 0, 0, cost)
    ]
    assert values(
        reconciliation.detect_drift(build_df(1, cost_usd=None), build_df(1))
    ) == [(event_id, "stale", 1, 0, cost)]
    assert values(reconciliation.detect_drift(build_df(1), build_df(1))) == []


def test_fiscal_year_is_labeled_by_end_year(spark):
    dim_df = dimensions.date_dimension(
        make_df(spark, "time TIMESTAMP", (at("06-01"),)), "time", fiscal_start_month=10
    )
    assert dim_df.count() == 366
    assert values(
        dim_df.filter("date_key IN (20240930, 20241001)"), "fiscal_quarter"
    ) == ["FY2024-Q4", "FY2025-Q1"]
