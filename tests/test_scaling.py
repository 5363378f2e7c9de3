"""Test the query plan properties that determine scalability on large and skewed data."""

import re
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.samples import event, executed_plan, write_inputs
from usagelake import storage
from usagelake.defaults import AS_OF
from usagelake.models import dimensions, events, facts, reconciliation, rules, users
from usagelake.operators.expectations import validate
from usagelake.operators.joins import skew_join
from usagelake.plans import maintenance, model_build, reports, star, upstream
from usagelake.sources.inputs import read_input
from usagelake.tables import silver


@pytest.fixture
def low_skew_limits(configure, many_tasks):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


@pytest.fixture
def hot_events(spark):
    """Return skewed staged events, half of which share a single user and date."""
    raw_df = spark.range(60_000, numPartitions=8).selectExpr(
        "string(id) AS event_id",
        "if(id % 2 = 0, 'hot', string(id % 999)) AS user_id",
        "timestamp_seconds(if(id % 2 = 0, 0, id % 20) * 86400) AS event_timestamp",
        "timestamp_seconds(0) AS _ingest_timestamp",
        "'request' AS event_type",
        *(
            f"'same' AS {name}"
            for name in ("model", "provider", "session_id", "tenant_id")
        ),
        *(f"abs(hash(id, '{name}') % 1000000) AS {name}" for name in facts.MEASURES),
    )
    return events.staged(raw_df)


def test_staging_partially_deduplicates_before_single_shuffle_and_prunes_payload(
    lake, small_inputs
):
    plan = executed_plan(upstream.get_staged_events(lake, small_inputs))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "payload" not in plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    hot_events, low_skew_limits
):
    first_days_df = hot_events.groupBy("user_id").agg(
        F.min("event_date").alias("first_day")
    )
    joined_df = skew_join(hot_events, first_days_df, ["user_id"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("user_id", "first_day").sum("tokens_used")
    )


def test_facts_use_skew_join_for_hot_user(
    lake, small_inputs, hot_events, low_skew_limits
):
    dimension_dfs = users.with_user_key(
        hot_events.select("user_id").distinct()
    ), upstream.get_keyed_models(lake, small_inputs)
    metered_df = hot_events.withColumns(
        {name: col("tokens_used") for name in ("input_tokens", "output_tokens")}
    )
    for build_fact in (facts.event_fact, facts.daily_usage):
        assert re.search(
            r"skew=true\) \[_hash#\d+L, user_id",
            executed_plan(build_fact(metered_df, *dimension_dfs)),
        )


def test_daily_fact_stages_once_without_shuffling_or_sorting_payload(lake, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_events=[event("1", payload='{"input_tokens": 4}')] * 2
    )
    staging_plans = []

    def capture_plan_and_materialize(df):
        staging_plans.append(executed_plan(df))
        return storage.materialize_measured(df)

    with patch.object(events, "materialize_measured", capture_plan_and_materialize):
        fact_df = facts.daily_usage(
            upstream.metered_events(lake, data_dir),
            *upstream.get_keyed_users_and_models(lake, data_dir),
        )
    assert len(staging_plans) == 1 and not re.search(
        r"(Exchange|Sort|Window).*payload", staging_plans[0]
    )
    assert (
        "Window" not in executed_plan(fact_df)
        and fact_df.first().total_tokens_input == 4
    )


def test_metering_partially_deduplicates_before_single_shuffle(spark, small_inputs):
    with patch.object(
        events, "materialize_measured", wraps=storage.materialize_measured
    ) as materialize_spy:
        events.metered(read_input(spark, small_inputs, "raw_events"))
    plan = executed_plan(materialize_spy.call_args_list[0].args[0])
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_hourly_fact_avoids_per_user_percentile_state(lake, small_inputs, hot_events):
    plan = executed_plan(
        facts.hourly_usage(hot_events, upstream.get_keyed_models(lake, small_inputs))
    )
    assert "percentile_approx" in plan and not re.search(
        r"keys=\[[^\]]*user_id.*percentile_approx", plan
    )


def test_backfill_shuffles_only_events_in_range(spark, small_inputs):
    predicate = col("event_timestamp") < "2023-12-15"
    plan = executed_plan(
        events.stage_matching_events(
            read_input(spark, small_inputs, "raw_events"), predicate
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi", plan, re.DOTALL
    )


def test_load_shuffles_once_when_ids_exceed_broadcast_threshold(
    spark, small_inputs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    predicate = col("event_timestamp") > "2024-02-01"
    plan = executed_plan(
        events.stage_matching_events(
            read_input(spark, small_inputs, "raw_events"), predicate
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_drift_detection_shuffles_stored_events_directly_after_scan(
    lake, small_inputs, many_tasks
):
    rebuilt_df = upstream.get_staged_events(lake, small_inputs)
    plan = executed_plan(
        reconciliation.detect_drift(
            storage.materialize_measured(rebuilt_df), rebuilt_df
        )
    )
    assert plan.count("Exchange") == 3
    assert re.search(r"Exchange.*\n.*ColumnarToRow\n.*FileScan.*event_date", plan)


def test_full_build_aggregates_by_user_in_one_shuffle_without_event_ids(
    lake, small_inputs, many_tasks
):
    dim_users = next(
        model
        for model in model_build.define_usage_models(AS_OF)
        if model.name == "dim_users"
    )
    materialized_df = storage.materialize_measured(
        upstream.get_staged_events(lake, small_inputs)
    )
    plan = executed_plan(
        dim_users.compute(
            upstream.get_staged_users(lake, small_inputs), materialized_df
        )
    )
    assert plan.count("Exchange") == 2 and not re.search(
        "Expand|Exchange.*event_id", plan
    )
    assert re.search(r"Exchange.*\n.*partial_count", plan)


def test_skewed_date_partition_is_written_by_multiple_tasks(
    lake, hot_events, low_skew_limits
):
    published_df = lake.publish(silver.STAGED_EVENTS, hot_events)
    assert (
        sum("event_date=1970-01-01" in file for file in published_df.inputFiles()) >= 4
    )


def test_plans_avoid_single_partition_cartesian_broadcast_and_python_operators(
    spark, lake, small_inputs, many_tasks
):
    staged_df = upstream.get_staged_events(lake, small_inputs)
    raw_users_df = read_input(spark, small_inputs, "raw_users")
    results = [
        star.build_dimension(spark, small_inputs),
        dimensions.user_dimension(users.staged(raw_users_df), staged_df, AS_OF),
        facts.client_sessions(staged_df, upstream.get_keyed_users(lake, small_inputs)),
        facts.sessionize_events(staged_df),
        users.build_profile_history(raw_users_df),
        users.group_linked_accounts(raw_users_df),
        reports.stream_batch_reconciliation(spark, small_inputs),
    ]
    for plan in map(executed_plan, results):
        assert not re.search("SinglePartition|Cartesian|Broadcast|Python", plan)


def test_row_level_expectations_share_one_scan(spark, small_inputs):
    report_df = validate(
        read_input(spark, small_inputs, "raw_events"), rules.EVENT_VALUE_EXPECTATIONS
    )
    assert executed_plan(report_df).count("FileScan") == 1


def test_json_is_parsed_once_regardless_of_filters(spark, small_inputs):
    assert (
        executed_plan(reports.stream_batch_reconciliation(spark, small_inputs)).count(
            "from_json"
        )
        == 1
    )


def test_date_range_read_prunes_other_partitions(spark, lake, awkward_inputs):
    result_df = maintenance.partition_pruned_read(spark, awkward_inputs, lake)
    for file in lake.table(silver.STAGED_EVENTS).read().inputFiles():
        if not re.search("event_date=2024-03-(2[5-9]|3[01])", file):
            with open(file.removeprefix("file:"), "r+b") as data_file:
                data_file.truncate(1)
    assert result_df.collect()


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared/"
    assert storage.get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
