"""Tests for incremental loads: affected rows and partitions, crash recovery and idempotency."""

from datetime import date, timedelta

import pytest

from tests.samples import at, event, make_df, user, values, write_inputs
from tests.stopping import (
    PARTITION_SWAP_PATTERNS,
    SimulatedCrash,
    files_by_partition,
    rewritten,
    stopping_at,
)
from usagelake import TableSpec
from usagelake.models import events, metrics
from usagelake.plans import incremental, marts, reports, staging
from usagelake.sources.deliveries import build_load_runs
from usagelake.tables import bronze, gold, silver
from usagelake.tables.loads import (
    assign_surrogate_keys,
    high_water_mark,
    load_new_files,
    load_incremental,
)

FIRST, SECOND = build_load_runs([date(2024, 2, 1)])


def day(day_of_month):
    return date(2024, 1, day_of_month)


@pytest.fixture
def raw(spark):
    """Return five events on January 1-4, plus a second load that corrects one, moves one, retracts one and adds two."""
    return make_df(
        spark,
        "raw_events",
        event("untouched", "01-01"),
        event("corrected", "01-02"),
        event("neighbour", "01-02"),
        event("moved", "01-03"),
        event(None, "01-04"),
        event("corrected", "01-02", "02-05", tokens_used=99),
        event("moved", "01-20", "02-05"),
        event(None, "01-01", "02-05", tokens_used=-1),
        event("undated", None, "02-05"),
        event("never valid", "01-01", "02-05", user_id=None),
    )


def test_zero_is_a_valid_high_water_mark(spark, lake):
    table = lake.table(TableSpec("sandbox", "numbers"))
    assert load_incremental(table, make_df(spark, "n INT", (None,)), "n") == 1
    assert load_incremental(table, make_df(spark, "n INT", (-1,), (0,)), "n") == 2
    next_batch_df = make_df(spark, "n INT", (None,), (0,), (1,), (1,))
    assert [load_incremental(table, next_batch_df, "n") for _ in range(2)] == [2, 0]
    assert values(table.read()) == [-1, 0, 1, 1]


@pytest.mark.parametrize("partition_by", [None, "event_date"])
def test_interrupted_append_does_not_advance_high_water_mark(
    spark, lake, configure, partition_by
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    table = lake.table(TableSpec("sandbox", "events", partition_by=partition_by))
    timestamps = ["01-01 12:00:00.000001", "01-01 12:00:00.000002", "01-02", "01-03"]
    df = events.staged(
        make_df(spark, "raw_events", *(event(ts, ts) for ts in timestamps))
    )
    load_incremental(table, df.filter(df.event_id == timestamps[0]), "event_timestamp")
    with pytest.raises(SimulatedCrash), high_water_mark(table, "event_timestamp"):
        # Simulate a partial write: some files exist, but no new partition is registered in the catalog.
        df.filter(df.event_id.isin(timestamps[1::2])).write.parquet(
            table.location(), "append", partition_by
        )
        raise SimulatedCrash
    assert [load_incremental(table, df, "event_timestamp") for _ in range(2)] == [3, 0]
    assert values(table.read(), "event_id") == timestamps


def test_high_water_mark_matching_redaction_pattern_survives_crash(spark, lake):
    table = lake.table(TableSpec("sandbox", "files"))
    load_incremental(table, make_df(spark, "name STRING", ("tokens-1",)), "name")
    with pytest.raises(SimulatedCrash), high_water_mark(table, "name"):
        raise SimulatedCrash
    load_incremental(table, make_df(spark, "name STRING", ("tokens-2",)), "name")
    assert values(table.read()) == ["tokens-1", "tokens-2"]


def test_overwrite_after_interrupted_append_is_not_rolled_back(spark, lake):
    table = lake.table(TableSpec("sandbox", "numbers"))
    load_incremental(table, spark.range(1), "id")
    with pytest.raises(SimulatedCrash), high_water_mark(table, "id"):
        raise SimulatedCrash
    table.overwrite(spark.range(3))
    load_incremental(table, spark.range(3, 4), "id")
    assert values(table.read()) == [0, 1, 2, 3]


def test_append_excludes_superseded_deliveries(spark, lake):
    table = lake.table(silver.STAGED_EVENTS)
    history = [
        event("old", "01-10"),
        event("back", "02-04", "02-05"),
        event("back", "01-09", "02-06"),
    ]
    raw_df = make_df(spark, "raw_events", *history, event("new", "02-06", "02-07"))
    rows_written = [
        incremental.append_newer_events(table, run.so_far(raw_df), run)
        for run in (FIRST, SECOND, SECOND)
    ]
    assert rows_written == [1, 1, 0]
    assert values(table.read(), "event_id") == ["new", "old"]


@pytest.mark.parametrize(("days", "tokens"), [(2, 10), (3, 99)])
def test_correction_is_applied_only_within_lookback_window(lake, raw, days, tokens):
    table = lake.table(silver.STAGED_EVENTS)
    for run in (FIRST, SECOND):
        incremental.merge_recent_events(table, run.so_far(raw), run, timedelta(days))
    assert values(table.read().filter("event_id = 'corrected'"), "tokens_used") == [
        tokens
    ]


@pytest.mark.parametrize("step", PARTITION_SWAP_PATTERNS)
def test_interrupted_merge_completes_on_retry(spark, lake, raw, step):
    table = lake.table(silver.STAGED_EVENTS)
    incremental.merge_event_deliveries(table, FIRST.new(raw), FIRST)
    files_before = files_by_partition(table)
    with stopping_at(spark, step), pytest.raises(SimulatedCrash):
        incremental.merge_event_deliveries(table, SECOND.new(raw), SECOND)
    for _ in range(2):
        incremental.merge_event_deliveries(table, SECOND.new(raw), SECOND)
        assert values(table.read(), *events.STAGED_COLUMNS) == values(
            events.staged(raw)
        )
    assert rewritten(files_before, files_by_partition(table)) == {
        day(2),
        day(3),
        day(4),
        day(20),
        None,
    }


def test_backfill_rewrites_only_partitions_in_date_range(lake, raw):
    table = lake.table(silver.STAGED_EVENTS)
    table.overwrite(events.staged(FIRST.new(raw)))
    files_before = files_by_partition(table)
    for _ in range(2):
        incremental.backfill_events(table, raw, day(2), day(3))
        actual = values(table.read(), "event_id", "tokens_used")
        assert actual == [
            (None, 10),
            ("corrected", 99),
            ("neighbour", 10),
            ("untouched", 10),
        ]
    assert rewritten(files_before, files_by_partition(table)) == {day(2), day(3)}


@pytest.mark.parametrize(
    "step", ["daily_metrics` DROP", "`events` SET LOCATION", "`events` DROP"]
)
def test_interrupted_refresh_completes_on_retry(spark, lake, raw, step):
    events_table = lake.table(silver.STAGED_EVENTS)
    metrics_table = lake.table(gold.DAILY_METRICS)
    incremental.refresh_metrics(events_table, metrics_table, FIRST.new(raw))
    files_before = files_by_partition(metrics_table)
    with stopping_at(spark, step), pytest.raises(SimulatedCrash):
        incremental.refresh_metrics(events_table, metrics_table, SECOND.new(raw))
    incremental.refresh_metrics(events_table, metrics_table, SECOND.new(raw))
    expected_df = metrics.daily_by_tenant(events.staged(raw))
    assert values(metrics_table.read(), *expected_df.columns) == values(expected_df)
    assert day(1) not in rewritten(files_before, files_by_partition(metrics_table))


def test_user_versions_are_ranked_by_raw_values_across_runs(spark, lake):
    table = lake.table(silver.STAGED_USERS)
    first = make_df(
        spark,
        "raw_users",
        user("ann", "01-09"),
        user(None, first_name="amy"),
        user("cy", first_name="Zed"),
    )
    second = make_df(
        spark,
        "raw_users",
        user("ann", "01-02", "02-05", first_name="late"),
        user(None, first_name="Zed"),
        user("cy", first_name="amy"),
    )
    for run, batch_df in ((FIRST, first), (SECOND, second), (SECOND, first)):
        incremental.merge_user_deliveries(table, batch_df, run)
    actual = values(
        table.read(), "user_id", "first_name", "inserted_run", "updated_run"
    )
    assert actual == [(None, "Amy", 1, 1), ("ann", None, 1, 1), ("cy", "Amy", 1, 2)]


def test_user_upsert_after_full_load_is_visible_to_marts(
    spark, lake, tmp_path, empty_inputs
):
    initial_users = [user("ann", "01-09", age="30"), user("bob", "01-09")]
    staging.stg_users(spark, write_inputs(tmp_path, raw_users=initial_users), lake)
    updates = [
        user("ann", "01-02", "02-05", country="old"),
        user("bob", "02-01", "02-05", country="new"),
        user("cy"),
    ]
    merged_df = incremental.stg_users_upsert(
        spark, write_inputs(tmp_path, raw_users=updates), lake
    )
    assert values(merged_df, "user_id", "inserted_run", "updated_run") == [
        ("ann", 0, 0),
        ("bob", 0, 2),
        ("cy", 1, 1),
    ]
    dim_df = marts.dim_users(spark, empty_inputs, lake)
    assert values(dim_df, "user_id", "country") == [
        ("ann", None),
        ("bob", "New"),
        ("cy", None),
    ]


def test_surrogate_keys_are_stable_across_loads(spark, lake):
    table = lake.table(silver.USER_KEYS)
    batches = (["m", "c"], ["z", "a", "m"], ["a"])
    batch_dfs = (
        make_df(spark, "name STRING", *((name,) for name in batch)) for batch in batches
    )
    assert [assign_surrogate_keys(table, df, ["name"], "key") for df in batch_dfs] == [
        2,
        2,
        0,
    ]
    assert values(table.read()) == [(1, "c"), (2, "m"), (3, "a"), (4, "z")]


def test_crash_before_ledger_update_does_not_duplicate_rows(spark, lake, raw):
    table = lake.table(bronze.EVENTS_BY_LOAD)
    ledger = lake.table(bronze.LOADED_FILES)
    load_new_files(table, ledger, FIRST.new(raw))
    with stopping_at(spark, "loaded_files` SET LOCATION"), pytest.raises(
        SimulatedCrash
    ):
        load_new_files(table, ledger, raw)
    assert [load_new_files(table, ledger, raw) for _ in range(2)] == [5, 0]
    assert values(table.read(), *raw.columns) == values(raw)
    assert values(ledger.read(), "_source_file", "load_run") == [
        ("events-01-11", 1),
        ("events-02-05", 2),
    ]


def test_keyed_load_inserts_new_rows_at_high_water_mark_once(spark, lake):
    table = lake.table(TableSpec("sandbox", "numbers"))
    schema = "id STRING, n INT"
    load_incremental(table, make_df(spark, schema, ("a", 1), ("b", 2)), "n")
    next_batch_df = make_df(
        spark, schema, ("a", 2), ("b", 2), (None, 2), ("c", 1), ("d", 3)
    )
    assert [
        load_incremental(table, next_batch_df, "n", key=["id"]) for _ in range(2)
    ] == [3, 0]
    assert values(table.read()) == [(None, 2), ("a", 1), ("a", 2), ("b", 2), ("d", 3)]


def test_late_arrivals_include_corrections_but_not_unchanged_redeliveries(
    spark, tmp_path
):
    redeliveries = [
        event("resent", delivered="01-30"),
        event("corrected", delivered="01-30", tokens_used=5),
    ]
    data = write_inputs(
        tmp_path, raw_events=[event("resent"), event("corrected"), *redeliveries]
    )
    assert values(
        reports.late_arrival_profile(spark, data, lookbacks=[7]),
        "total_events",
        "later_events",
    ) == [(2, 1)]
