"""Test sketch estimates against exact results, and the churn model against baselines on out-of-time data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tests.comparison import assert_equals_sql, run_sql
from tests.samples import at, event, values, write_inputs
from usagelake.models import metrics, sketches
from usagelake.plain_sql import get_sql_by_name
from usagelake.plans import marts
from usagelake.sources.inputs import input_location
from usagelake.tables import gold

DATED_EVENTS_SQL = (
    f"SELECT * FROM ({get_sql_by_name('stg_events')}) WHERE event_date IS NOT NULL"
)
QUANTILES = [Fraction(50, 100), Fraction(95, 100), Fraction(99, 100)]


@pytest.fixture
def busy_days(spark):
    """Return events on a few spread-out dates, with enough users and latencies to force every sketch to approximate."""
    return spark.range(240_000, numPartitions=12).selectExpr(
        "date_add(DATE '2024-01-25', array(0, 6, 7, 29, 30)[int(id % 5)]) AS event_date",
        "TIMESTAMP '2024-01-25 00:00:00Z' AS event_timestamp",
        "string(id div 3) AS user_id",
        "if(id % 7 = 0, NULL, 'small') AS model",
        "int(pow(pmod(xxhash64(id), 1000), 2) + id div 10) AS latency_ms",
        "'north' AS provider",
        "1 AS tokens_used",
        "1 AS cost_usd",
    )


def assert_ranks_within(percentiles, latencies, tolerance):
    ordered = sorted(latencies)
    for q, estimate in zip(QUANTILES, percentiles, strict=True):
        low, high = (
            min(math.ceil(bound * len(ordered)), len(ordered))
            for bound in (q - tolerance, q + tolerance)
        )
        assert ordered[low - 1] <= estimate <= ordered[high - 1]
    assert list(percentiles) == sorted(percentiles)


def assert_active_users(estimates_df, events):
    users_by_day = defaultdict(list)
    for row in events.select(["event_date", "user_id"]).to_pylist():
        users_by_day[row["event_date"]].append(row["user_id"])
    rows = values(estimates_df)
    assert [row[:2] for row in rows] == sorted(
        (day, len(users)) for day, users in users_by_day.items()
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates):
            active_users = {
                user
                for lag in range(window_days)
                for user in users_by_day.get(day - timedelta(lag), ())
            }
            assert estimate == pytest.approx(len(active_users), rel=0.05, abs=2)


def assert_rollup(rollup_df, events):
    latencies_by_period = defaultdict(list)
    for model, day, latency in zip(
        *events.select(["model", "event_date", "latency_ms"]).to_pydict().values()
    ):
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            latencies_by_period[(model, *period)].append(latency)
    rows = values(rollup_df)
    assert len(rows) == len(latencies_by_period)
    for model, grain, period_start, call_count, *percentiles, max_latency in rows:
        latencies = latencies_by_period[model, grain, period_start]
        assert (call_count, max_latency) == (len(latencies), max(latencies))
        assert_ranks_within(percentiles, latencies, Fraction(2, 100))


@pytest.mark.parametrize("inputs", ["medium_inputs", "awkward_inputs"])
def test_sketch_jobs_match_staged_events(spark, request, inputs):
    data = request.getfixturevalue(inputs)
    assert_active_users(
        marts.approx_active_users(spark, data), run_sql(data, DATED_EVENTS_SQL)
    )
    assert_rollup(
        marts.latency_percentile_rollup(spark, data), run_sql(data, DATED_EVENTS_SQL)
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(busy_days):
    users = sketches.build_daily_user_sketches(busy_days)
    latencies = sketches.build_daily_latency_sketches(busy_days)
    assert_active_users(sketches.estimate_active_users(users), busy_days.toArrow())
    assert_rollup(sketches.roll_up_latency_percentiles(latencies), busy_days.toArrow())
    assert (
        max(map(len, values(users, "users") + values(latencies, "latencies"))) < 32_000
    )


def test_large_group_percentiles_are_within_rank_tolerance(busy_days):
    hourly_df = metrics.hourly_performance(busy_days).filter("model = 'small'")
    (percentiles,) = values(hourly_df, "p50_latency", "p95_latency", "p99_latency")
    assert_ranks_within(
        percentiles,
        values(busy_days.filter("model = 'small'"), "latency_ms"),
        Fraction(1, 1000),
    )


def area_under_roc(scores, labels):
    churned, retained = (
        [score for score, label in zip(scores, labels) if label is target]
        for target in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in churned for b in retained) / (
        len(churned) * len(retained)
    )


def churn_labels_sql(cutoff):
    return f"""
        SELECT user_id, (DATE '{cutoff}' - max(event_date) FILTER (event_date < '{cutoff}'))::INTEGER AS days_idle,
            NOT bool_or(event_date BETWEEN '{cutoff}' AND DATE '{cutoff}' + 29) AS churned
        FROM ({DATED_EVENTS_SQL}) GROUP BY user_id HAVING min(event_date) < '{cutoff}'"""


@pytest.mark.parametrize("inputs", ["medium_inputs", "large_inputs"])
def test_churn_model_meets_baselines_on_holdout_month(spark, lake, request, inputs):
    data = request.getfixturevalue(inputs)
    scored_df = marts.churn_risk_model(spark, data, lake)
    assert_equals_sql(
        scored_df.drop("risk_score"), data, churn_labels_sql("2024-03-02")
    )

    _, days_idle, scores, labels = zip(*values(scored_df))
    training_churn_rate = pc.mean(
        run_sql(data, churn_labels_sql("2024-02-01"))["churned"]
    ).as_py()
    brier_score = sum(
        (score - label) ** 2 for score, label in zip(scores, labels)
    ) / len(scores)
    assert (
        brier_score
        <= sum((training_churn_rate - label) ** 2 for label in labels) / len(scores)
        + 0.01
    )
    assert area_under_roc(scores, labels) >= area_under_roc(days_idle, labels) - 0.05

    (entry,) = lake.table(gold.CHURN_MODELS).read().collect()
    assert (entry.squared_error, entry.auc) == pytest.approx(
        (brier_score, area_under_roc(scores, labels)), abs=0.002
    )
    assert PipelineModel.load(entry.location).stages


def test_future_events_do_not_leak_into_churn_scores(spark, tmp_path, small_inputs):
    staged = run_sql(small_inputs, DATED_EVENTS_SQL).to_pylist()
    past_inputs = write_inputs(
        tmp_path,
        raw_events=[row for row in staged if row["event_timestamp"] < at("03-02")],
    )
    assert pq.read_metadata(input_location(past_inputs, "raw_events")).num_rows < len(
        staged
    )
    scored_dfs = (
        marts.churn_risk_model(spark, data) for data in (small_inputs, past_inputs)
    )
    scores = [dict(values(df, "user_id", "risk_score")) for df in scored_dfs]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_churn_model_handles_all_users_churned(spark, tmp_path):
    data = write_inputs(tmp_path, raw_events=[event("1"), event("2", user_id="bob")])
    assert values(marts.churn_risk_model(spark, data)) == [
        ("ann", 52, 1.0, True),
        ("bob", 52, 1.0, True),
    ]
    with pytest.raises(ValueError):
        marts.churn_risk_model(spark, data, score_at=date(2024, 3, 1))
