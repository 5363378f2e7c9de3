import json
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    make_arrow_table,
    event,
    make_log_record,
    user,
    values,
    write_inputs,
)
from usagelake import Lakehouse, cli
from usagelake.jobs import parse_settings
from usagelake.operators.expectations import FailurePolicy, QualityError
from usagelake.plans import incremental, marts, quality
from usagelake.sources.inputs import input_location
from usagelake.streaming.launch import STREAMS


@pytest.fixture
def lake(spark, lake, tmp_path):
    return Lakehouse.at(spark, str(tmp_path / "lake"), lake.prefix)


@pytest.fixture
def command(lake, tmp_path):
    return lambda *args: cli.main(
        [*map(str, args), "--lake", str(tmp_path / "lake"), "--prefix", lake.prefix]
    )


def test_lists_and_runs_jobs(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "fact_sessions_gap: Sessions derived from pauses" in capsys.readouterr().out
    data_dir = write_inputs(
        tmp_path, raw_events=[event("1", "01-10 12:00"), event("2", "01-10 12:10")]
    )
    cli.main(
        [
            "run",
            "fact_sessions_gap",
            "--data",
            data_dir,
            "--set",
            "gap=5m",
            "--output",
            f"{data_dir}/sessions",
        ]
    )
    assert spark.read.parquet(f"{data_dir}/sessions").count() == 2


@pytest.mark.parametrize(
    "wrong",
    [
        ["no_such_job"],
        ["stg_users", "--set", "gap=5m"],
        ["dim_users", "--set", "x"],
        ["validate_users", "--lake", "x"],
    ],
)
def test_run_rejects_invalid_arguments(wrong):
    with pytest.raises(SystemExit):
        cli.main(["run", *wrong, "--data", "unread"])


def test_setting_types_are_inferred_from_defaults():
    settings = parse_settings(
        incremental.events_lookback_load,
        {"cutoffs": "2024-01-05,2024-01-06", "lookback": "36h"},
    )
    assert settings == {
        "cutoffs": (date(2024, 1, 5), date(2024, 1, 6)),
        "lookback": timedelta(hours=36),
    }
    assert parse_settings(quality.quality_policy_gate, {"policies": "drop"}) == {
        "policies": (FailurePolicy.DROP,)
    }
    assert parse_settings(quality.shared_emails, {"fail": "true"}) == {"fail": True}
    assert (
        datetime.now(UTC).date()
        <= parse_settings(marts.dim_users, {"as_of": "today"})["as_of"]
    )
    with pytest.raises(ValueError):
        parse_settings(quality.shared_emails, {"fail": "perhaps"})


def test_ingest_refine_and_tidy_commands(lake, command, tmp_path):
    csv_path = tmp_path / "people.csv"
    rules_path = tmp_path / "rules.json"
    for csv_content in ("id,name\n1, Ann\n", "id,name\n1,Again\n2,\n"):
        csv_path.write_text(csv_content)
        command("ingest", csv_path, "bronze.people", "--format", "csv", "--newer", "id")
    cleaning_rules = [{"type": "trim", "column": "name"}]
    expectations = [{"type": "not_null", "column": "name"}]
    rules_path.write_text(
        json.dumps({"cleaning": cleaning_rules, "expectations": expectations})
    )
    with pytest.raises(QualityError):
        command(
            "refine",
            "bronze.people",
            "silver.people",
            "--rules",
            rules_path,
            "--policy",
            "fail",
        )
    command(
        "refine",
        "bronze.people",
        "silver.people",
        "--rules",
        rules_path,
        "--policy",
        "drop",
    )
    assert values(
        lake.table_named("silver.people").read(), "name", "_source_table"
    ) == [("Ann", "bronze.people")]

    command("tidy", "bronze.people")
    assert values(lake.table_named("bronze.people_files").read(), "status") == [
        "in_use",
        "retained",
        "retained",
    ]


def test_every_stream_can_be_started_by_name(lake, command, tmp_path):
    data_dir = write_inputs(
        tmp_path, stream_records=[make_log_record(1)], raw_users=[user("ann")]
    )
    for dimension in ("dim_users", "dim_models"):
        command("run", dimension, "--data", data_dir)
    command(
        "stream",
        *STREAMS,
        "--archive",
        input_location(data_dir, "stream_records"),
        "--once",
    )
    event_tables = (
        "bronze.stream_events",
        "bronze.usable_events",
        "silver.stream_clean_events",
        "silver.distinct_events",
    )
    for table_name in (*event_tables, "silver.latest_events", "gold.stream_sessions"):
        assert values(lake.table_named(table_name).read(), "user_id") == ["ann"]
    assert values(
        lake.table_named("gold.stream_hourly_metrics").read(), "total_calls"
    ) == [1]
    assert values(
        lake.table_named("gold.stream_fact_events").read(), "user_key", "model_key"
    ) == [(1, -1)]

    command("summarise", "--as-of", "2024-02-09")
    assert values(
        lake.table_named("gold.stream_daily_metrics").read(), "total_events"
    ) == [1]
    assert values(lake.table_named("gold.stream_user_360").read(), "is_active_30d") == [
        True
    ]


def test_streaming_medallion_resumes_without_data_loss_or_duplicates(
    lake, command, tmp_path
):
    archive_dir = tmp_path / "archive"
    landing_dir = tmp_path / "landing"
    archive_dir.mkdir()
    landing_dir.mkdir()
    for i, sent_at in enumerate(("01-10 12:00", "02-10 12:00", None)):
        if sent_at:
            records = [
                make_log_record(2 * i, sent_at),
                make_log_record(2 * i + 1, sent_at, tokens_used=99),
            ]
            pq.write_table(
                make_arrow_table("stream_records", records),
                archive_dir / f"{i}.parquet",
            )
            (landing_dir / f"{i}.json").write_text(json.dumps({"number": i}))
        command(
            "medallion",
            "--archive",
            archive_dir,
            "--landing",
            landing_dir,
            "--as-of",
            "2024-02-11",
        )
    assert lake.table_named("bronze.stream_values").read().count() == 4
    assert values(lake.table_named("bronze.landed_api_calls").read(), "number") == [
        0,
        1,
    ]
    assert values(
        lake.table_named("gold.stream_daily_metrics").read(), "total_tokens"
    ) == [10, 10]
    assert values(
        lake.table_named("gold.stream_user_360").read(),
        "lifetime_tokens",
        "is_active_30d",
    ) == [(20, True)]


def test_watch_ingests_landing_files_incrementally(lake, command, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i in range(2):
        (landing_dir / f"{i}.json").write_text(json.dumps({"number": i}))
        command("watch", landing_dir, "bronze.landed", "--once")
    assert values(lake.table_named("bronze.landed").read(), "number") == [0, 1]
    command("tables")
    assert capsys.readouterr().out.startswith(
        "bronze.landed domain=analytics layer=bronze"
    )
