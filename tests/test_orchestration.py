import json
import time
from datetime import date, timedelta
from graphlib import CycleError
from pathlib import Path

import pytest

from tests.comparison import assert_equals_sql
from tests.samples import at, event, make_df, user, values, write_inputs
from tests.stopping import files_by_partition, rewritten, stopping_at
from usagelake import TableSpec, storage
from usagelake.locking import AlreadyRunning, exclusive_run
from usagelake.models import events, metrics
from usagelake.operators.expectations import QualityError
from usagelake.plain_sql import get_job_sql, get_sql_by_name
from usagelake.plans import incremental, marts, reports, staging, star
from usagelake.plans.model_build import DataTest, Model, build, build_models_and_test
from usagelake.plans.nightly import NightlyJob, StageFailed, run_daily_medallion
from usagelake.tables import gold, silver

HOUR = timedelta(hours=1)


def model(name, *inputs, compute=lambda df, *_: df, **kwargs):
    return Model(TableSpec("silver", name), compute, inputs, **kwargs)


def test_failed_model_skips_only_downstream_nodes(spark, lake):
    models = [
        model("after_broken", "broken", "fine"),
        model("after_fine", "fine", schema=" marts "),
        model("broken", "numbers", compute=lambda df: df.select("absent")),
        model("fine", "numbers"),
    ]
    tests = [
        DataTest("has_no_rows", lambda df: df, ["after_fine"]),
        DataTest("is_positive", lambda df: df.filter("id < 0"), ["fine"]),
        DataTest("unreachable", lambda df: df, ["after_broken"]),
    ]
    results = build(
        lake, {"numbers": spark.range(3)}, models, tests, default_schema="dev"
    )
    assert {result.node: (result.row_count, result.status) for result in results} == {
        "fine": (3, "success"),
        "after_fine": (3, "success"),
        "broken": (None, "error"),
        "after_broken": (None, "skipped"),
        "has_no_rows": (3, "fail"),
        "is_positive": (0, "pass"),
        "unreachable": (None, "skipped"),
    }
    assert all(
        spark.catalog.tableExists(lake.prefix + name)
        for name in ("dev.fine", "marts.after_fine")
    )


def test_build_rejects_cycles_and_unknown_dependencies(lake):
    with pytest.raises(CycleError):
        build(lake, {}, [model("a", "b"), model("b", "a")])
    with pytest.raises(ValueError, match="nowhere"):
        build(lake, {}, [model("a", "nowhere")])


def test_build_in_fail_mode_writes_all_tables_before_raising(spark, lake, tmp_path):
    with pytest.raises(QualityError, match="test_not_null_user_id"):
        build_models_and_test(
            spark, write_inputs(tmp_path, raw_users=[user(None)]), lake, fail=True
        )
    assert len(lake.tables()) == 4


def test_view_feeds_downstream_models_without_materializing(spark, lake):
    models = [
        model("odd", "numbers", compute=lambda df: df.filter("id % 2 = 1"), store=None),
        model("kept", "odd"),
    ]
    results = build(lake, {"numbers": spark.range(4)}, models)
    assert [(result.row_count, result.status) for result in results] == [
        (None, "success"),
        (2, "success"),
    ]
    assert values(spark.table(f"{lake.prefix}silver_odd")) == [1, 3]
    assert not lake.table_named("silver.odd").exists()


def test_incremental_models_append_newer_events_and_merge_users(spark, lake, tmp_path):
    loads = [
        {"raw_events": [event("first")], "raw_users": [user("ann"), user("bob")]},
        {
            "raw_events": [event("late", "01-02"), event("new", "01-20")],
            "raw_users": [user("ann", age="30")],
        },
        {"raw_events": [event("new", "01-21")]},
    ]
    for tables in loads:
        build_models_and_test(
            spark, write_inputs(tmp_path, **tables), lake, incremental=True
        )
    assert values(lake.table(silver.STAGED_EVENTS).read(), "event_id") == [
        "first",
        "new",
        "new",
    ]
    assert values(lake.table(silver.STAGED_USERS).read(), "user_id", "age") == [
        ("ann", 30),
        ("bob", None),
    ]
    assert values(lake.table(gold.DIM_USERS).read(), "user_id", "lifetime_events") == [
        ("ann", 2),
        ("bob", 0),
    ]


def test_jobs_reuse_existing_lakehouse_tables(
    spark, lake, awkward_inputs, empty_inputs
):
    staging.stg_events(spark, awkward_inputs, lake)
    daily_df = marts.daily_metrics_tenant(spark, empty_inputs, lake)
    assert_equals_sql(daily_df, awkward_inputs, get_job_sql(marts.daily_metrics_tenant))


def test_star_schema_matches_per_table_reference_sql(
    spark, lake, awkward_inputs, empty_inputs
):
    star.build_star_schema(spark, awkward_inputs, lake)
    for spec in (
        gold.DIM_USERS,
        gold.DIM_USER_360,
        gold.FACT_DAILY_USAGE,
        gold.FACT_SESSIONS,
        gold.HOURLY_METRICS,
    ):
        assert_equals_sql(
            lake.table(spec).read_unstamped(),
            awkward_inputs,
            get_sql_by_name(spec.name),
        )
    assert_equals_sql(
        lake.table(gold.FACT_EVENTS).read_unstamped(),
        awkward_inputs,
        get_job_sql(star.build_fact),
    )
    for report in (reports.star_monthly_usage, reports.list_price_variance):
        assert_equals_sql(
            report(spark, empty_inputs, lake), awkward_inputs, get_job_sql(report)
        )


def test_nightly_job_aborts_on_stage_failure_and_completes_on_rerun(
    spark, lake, awkward_inputs
):
    job = NightlyJob(lake, awkward_inputs)
    with stopping_at(spark, "CREATE TABLE .*silver`.`events"), pytest.raises(
        StageFailed, match="Stage 3"
    ):
        job.run()
    assert job.bronze_events.exists() and not job.daily.exists()
    for _ in range(2):
        assert_equals_sql(job.run(), awkward_inputs, get_job_sql(run_daily_medallion))


def test_incremental_runs_ingest_only_new_records_from_selected_source(
    spark, lake, tmp_path
):
    first_batch = [event("1"), event("2")]
    second_batch = [event("2", delivered="01-12", tokens_used=5)]
    for batch, source, expected in (
        (first_batch, "all", (2, 20)),
        (second_batch, "api", (2, 20)),
        (second_batch, "files", (3, 15)),
    ):
        data_dir = write_inputs(tmp_path, raw_events=batch)
        report_df = run_daily_medallion(spark, data_dir, lake, source, incremental=True)
        table_stats = {row.table_name: row for row in report_df.collect()}
        assert (
            table_stats["bronze.events"].row_count,
            table_stats["gold.daily_metrics"].total_tokens,
        ) == expected


@pytest.mark.parametrize(
    "step",
    ["silver`.`events` DROP", "model_performance` SET LOCATION", "SET .*staged_until"],
)
def test_interrupted_incremental_run_recovers_without_rewriting_other_partitions(
    spark, lake, tmp_path, step
):
    first_batch = [
        event("untouched", "01-01"),
        event("moved", "01-02"),
        event("withdrawn", "01-03"),
        event("undated", None),
    ]
    second_batch = [
        event("moved", "01-04", "01-12"),
        event("withdrawn", "01-03", "01-12", tokens_used=-1),
    ]
    NightlyJob(
        lake,
        write_inputs(tmp_path, raw_events=first_batch + second_batch),
        until=date(2024, 1, 12),
    ).run()
    job = NightlyJob(lake, str(tmp_path), incremental=True)
    files_by_table = {
        table: files_by_partition(table)
        for table in (job.silver_events, job.daily, job.hourly)
    }
    (computed_at,) = set(values(job.daily.read(), "_computed_at"))
    with stopping_at(spark, step), pytest.raises(StageFailed):
        job.run()
    job.run()

    staged_df = events.staged(make_df(spark, "raw_events", *first_batch, *second_batch))
    expected = {
        job.daily: metrics.daily_by_tenant(staged_df),
        job.hourly: metrics.hourly_performance(staged_df),
    }
    for table, expected_df in expected.items():
        assert values(table.read(), *expected_df.columns) == values(expected_df)
    for table, files_before in files_by_table.items():
        assert rewritten(files_before, files_by_partition(table)) == {
            date(2024, 1, day) for day in (2, 3, 4)
        }
    audit_rows = values(job.daily.read(), "event_date", "_computed_at")
    assert [day for day, timestamp in audit_rows if timestamp == computed_at] == [
        None,
        date(2024, 1, 1),
    ]


def test_incremental_run_reads_no_old_partitions_for_watermark_or_totals(
    lake, tmp_path
):
    NightlyJob(lake, write_inputs(tmp_path, raw_events=[event("old", "01-01")])).run()
    job = NightlyJob(
        lake,
        write_inputs(tmp_path, raw_events=[event("new", "01-11", "01-12")]),
        incremental=True,
    )
    for table in (job.bronze_events, job.silver_events, job.daily, job.hourly):
        for file in table.read().inputFiles():
            Path(file.removeprefix("file:")).write_text("spoiled for the test")
    job.ingest_files()
    job.build_gold()
    totals = values(
        job.check_gold().dropna(subset="total_tokens"), "stage", "total_tokens"
    )
    assert totals == [(2, 20), (3, 10), (4, 10), (4, 10)]


def test_incremental_runs_load_new_users_regardless_of_updated_at(lake, tmp_path):
    api_users = [
        ("01-31", "ann", "2024-01-20"),
        ("01-31", "bob", None),
        ("02-29", "cy", "2024-01-05"),
    ]
    pages = [
        (
            page_id,
            "url",
            at(fetched_at),
            json.dumps([{"user_id": name, "email": name, "updated_at": updated_at}]),
        )
        for page_id, (fetched_at, name, updated_at) in enumerate(api_users)
    ]
    for available_pages in (pages[:1], pages):
        job = NightlyJob(
            lake,
            write_inputs(tmp_path, user_api_pages=available_pages),
            incremental=True,
        )
        job.ingest_api()
    assert values(job.bronze_users.read(), "user_id") == ["ann", "bob", "cy"]


def test_all_staging_jobs_update_table_read_by_marts(
    spark, lake, tmp_path, empty_inputs
):
    raw_events = [
        event("moved", "01-02"),
        event("second", "01-03", "01-12"),
        event("moved", "01-04", "01-13"),
    ]
    staging.stg_events(spark, write_inputs(tmp_path, raw_events=raw_events[:1]), lake)
    run_daily_medallion(
        spark, write_inputs(tmp_path, raw_events=raw_events[:2]), lake, incremental=True
    )
    assert [
        day.day
        for day in values(
            marts.daily_metrics_tenant(spark, empty_inputs, lake), "event_date"
        )
    ] == [2, 3]

    incremental.upsert_events(
        spark, write_inputs(tmp_path, raw_events=raw_events), lake, cutoffs=()
    )
    run_daily_medallion(spark, str(tmp_path), lake, incremental=True, fail=True)
    assert [
        day.day for day in values(lake.table(gold.DAILY_METRICS).read(), "event_date")
    ] == [3, 4]


def test_gold_totals_mismatch_is_detected_and_missing_partitions_are_rebuilt(
    lake, tmp_path
):
    job = NightlyJob(lake, write_inputs(tmp_path, raw_events=[event("1")]))
    job.run()
    job.daily.truncate()
    assert values(job.check_gold().filter("stage = 4"), "check_passed") == [False, True]
    with pytest.raises(QualityError):
        NightlyJob(lake, job.data_dir, fail_on_mismatch=True).check_gold()
    NightlyJob(lake, job.data_dir, incremental=True).build_gold()
    assert values(job.check_gold().filter("stage = 4"), "check_passed") == [True, True]


def test_lock_prevents_concurrent_nightly_runs(spark, lake, empty_inputs):
    lock_dir = lake.path("locks", "nightly")
    with exclusive_run(spark, lock_dir, HOUR), pytest.raises(AlreadyRunning):
        NightlyJob(lake, empty_inputs).run()
    assert storage.list_names(spark, lock_dir) == []


def test_lease_of_killed_run_expires(spark, tmp_path):
    storage.ScratchPath(spark, f"{tmp_path}/killed").write_text(at("01-01").isoformat())
    with exclusive_run(spark, str(tmp_path), HOUR):
        assert len(storage.list_names(spark, str(tmp_path))) == 2


def test_active_run_holds_lock_beyond_initial_lease(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), timedelta(seconds=4)) as renew_lease:
        time.sleep(5)
        with pytest.raises(AlreadyRunning), exclusive_run(spark, str(tmp_path)):
            pass
        renew_lease()


def test_renewing_expired_lease_raises_timeout(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), HOUR) as renew_lease, pytest.raises(
        TimeoutError
    ):
        (lock_file,) = storage.list_names(spark, str(tmp_path))
        storage.ScratchPath(spark, f"{tmp_path}/{lock_file}").write_text(
            at("01-01").isoformat()
        )
        renew_lease()
