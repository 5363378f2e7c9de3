"""Streaming results are the same regardless of micro-batch boundaries or where a query is interrupted."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_equals_sql
from tests.samples import make_arrow_table, at, make_log_record, values
from tests.stopping import PARTITION_SWAP_PATTERNS, files_by_partition, stopping_at
from usagelake import storage
from usagelake.plain_sql import get_job_sql
from usagelake.sources.inputs import INPUT_SCHEMAS, input_location
from usagelake.sources.message_log import ArchivedLog
from usagelake.streaming import chain, events, ingestion, sessions
from usagelake.streaming.sinks import (
    CATCH_UP,
    StreamOptions,
    append_stream,
    await_and_read,
    await_streams,
)
from usagelake.tables import bronze, gold, silver


@pytest.fixture
def log(spark, tmp_path):
    archive_dir = tmp_path / "stream_records.parquet"
    archive_dir.mkdir()
    return ArchivedLog(spark, str(archive_dir))


@pytest.fixture
def deliver(log):
    file_ids = count()
    return lambda *rows: pq.write_table(
        make_arrow_table("stream_records", rows),
        f"{log.location}/{next(file_ids)}.parquet",
    )


def delete_last_commits(lake):
    """Simulate every stream crashing after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(lake.path("progress").removeprefix("file:")).glob(
        "*/commits"
    ):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "jobs",
    [
        [ingestion.stream_bronze_events],
        [ingestion.stream_quarantine],
        [chain.stream_parsed_events],
        [
            chain.stream_expectation_counts,
            chain.stream_clean_events,
            chain.stream_daily_metrics,
        ],
        [events.stream_upsert_events],
        [events.stream_hourly_metrics],
        [events.stream_keyed_events],
        [sessions.stream_sessions],
    ],
    ids=lambda jobs: jobs[0].__name__,
)
def test_results_match_sql_after_shuffled_batches_restarts_and_replays(
    spark, lake, tmp_path, deliver, awkward_inputs, jobs
):
    for table in INPUT_SCHEMAS.keys() - {"stream_records"}:
        Path(input_location(tmp_path, table)).symlink_to(
            input_location(awkward_inputs, table)
        )
    records = pq.read_table(
        input_location(awkward_inputs, "stream_records")
    ).to_pylist()
    random.Random(2).shuffle(records)
    for batch_index in range(3):
        deliver(*records[batch_index::3])
        jobs[0](spark, str(tmp_path), lake)
        if batch_index > 0:
            delete_last_commits(lake)
    for job in jobs:
        assert_equals_sql(
            job(spark, str(tmp_path), lake), awkward_inputs, get_job_sql(job)
        )


@pytest.mark.parametrize("step", PARTITION_SWAP_PATTERNS[1:])
def test_late_record_merges_two_sessions_despite_interruption(
    spark, lake, log, deliver, step
):
    table = lake.table(gold.STREAM_SESSIONS)
    deliver(make_log_record(1, "01-10 23:40"), make_log_record(2, "01-11 00:40"))
    assert (
        await_and_read(table, sessions.start_sessions(log, table, CATCH_UP)).count()
        == 2
    )
    deliver(
        make_log_record(3, "01-11 00:10", event_type="error"),
        make_log_record(4, "01-12"),
    )
    with stopping_at(spark, step), pytest.raises(StreamingQueryException):
        await_and_read(table, sessions.start_sessions(log, table, CATCH_UP))
    await_and_read(table, sessions.start_sessions(log, table, CATCH_UP))
    assert values(table.read_unstamped()) == [
        ("ann", at("01-10 23:40"), at("01-11 00:40"), 3, 1, 30, date(2024, 1, 11)),
        ("ann", at("01-12"), at("01-12"), 1, 0, 10, None),
    ]


def test_expectation_counts_reflect_replaced_row_after_interrupted_batch(
    spark, lake, tmp_path, deliver
):
    deliver(
        make_log_record(1, partition=1, tokens_used=-1),
        make_log_record(2, "01-11", tokens_used=None),
    )
    chain.stream_clean_events(spark, str(tmp_path), lake)
    deliver(make_log_record(3, partition=0), make_log_record(4, "01-12"))
    with stopping_at(spark, r"\) SET LOCATION"), pytest.raises(StreamingQueryException):
        chain.stream_clean_events(spark, str(tmp_path), lake)
    counts_df = chain.stream_expectation_counts(spark, str(tmp_path), lake)
    assert values(counts_df.filter("expectation = 'valid_tokens'")) == [
        ("valid_tokens", "warn", 3, 2, 0, 1)
    ]


def test_closed_sessions_are_appended_and_not_rewritten(lake, log, deliver):
    table = lake.table(gold.STREAM_SESSIONS)
    day = date(2024, 1, 10)
    files = []
    batches = [
        [make_log_record(1, "01-10 08:00"), make_log_record(2, "01-10 12:00")],
        [
            make_log_record(3, "01-10 12:30"),
            make_log_record(4, "01-10 13:00", user_id="bob"),
        ],
        [make_log_record(5, "01-10 13:01", user_id="bob")],
        [make_log_record(6, "01-10 23:00", event_type="not usage")],
    ]
    for batch in batches:
        deliver(*batch)
        await_and_read(table, sessions.start_sessions(log, table, CATCH_UP))
        files.append(files_by_partition(table)[day])
    assert files[0] == files[1] < files[2] == files[3]
    actual = values(table.read(), "user_id", "records_in_session", "end_date")
    assert actual == [("ann", 1, day), ("ann", 2, day), ("bob", 2, None)]


def test_merge_stream_cleans_up_expired_files(lake, log, deliver):
    table = lake.table(gold.STREAM_SESSIONS)
    for minute in range(4):
        deliver(make_log_record(minute, f"01-10 12:0{minute}"))
    options = StreamOptions(interval=None, tidy_every=2, retention=timedelta(0))
    query = sessions.start_sessions(replace(log, files_per_batch=1), table, options)
    assert values(await_and_read(table, query), "records_in_session") == [4]
    inventory = values(
        lake.table_named("gold.stream_sessions_files").read(), "file", "status"
    )
    assert [status for _, status in inventory] == [
        "removed",
        "retained",
        "retained",
        "in_use",
    ]
    assert (
        len(storage.list_names(lake.spark, f"{options.checkpoint(table)}/changes/rows"))
        == 1
    )


def test_stream_failure_stops_other_streams(lake, log, deliver):
    deliver(make_log_record(1))
    options = StreamOptions(interval="100 milliseconds")
    healthy_query = chain.start_raw(log, lake.table(bronze.STREAM_VALUES), options)
    failing_df = log.subscribe(["user-events"]).selectExpr(
        "string(raise_error(topic)) AS never"
    )
    with pytest.raises(StreamingQueryException):
        await_streams(
            healthy_query,
            append_stream(lake.table_named("sandbox.never"), failing_df, options),
        )
    assert not healthy_query.isActive


def test_deduplication_keys_survive_restarts_then_expire(lake, log, deliver):
    table = lake.table(silver.DISTINCT_EVENTS)
    batches = [
        [
            make_log_record(offset, "01-10 12:00", event_id="retried")
            for offset in range(40)
        ]
        + [make_log_record(40, event_id="resent")],
        [
            make_log_record(41, "01-10 13:59", event_id="retried"),
            make_log_record(42, "01-10 17:00"),
            make_log_record(43, event_id=None),
        ],
        [make_log_record(44, "01-10 17:01", event_id="resent")],
    ]
    for batch in batches:
        deliver(*batch)
        query = events.start_distinct(log, table, CATCH_UP, memory=timedelta(hours=2))
        result_df = await_and_read(table, query)
    assert values(events.count_copies_per_event(result_df)) == [
        ("e42", 1),
        ("resent", 2),
        ("retried", 1),
    ]
    assert query.lastProgress.stateOperators == []


def test_deduplication_keeps_late_new_ids_and_replay_is_idempotent(lake, log, deliver):
    table = lake.table(silver.DISTINCT_EVENTS)
    five_days_late = [
        make_log_record(4, "01-05"),
        make_log_record(5, "01-05", event_id="e1"),
    ]
    for batch in (
        [make_log_record(1, "01-05 11:00"), make_log_record(2)],
        [make_log_record(3)],
        five_days_late,
    ):
        deliver(*batch)
        await_and_read(table, events.start_distinct(log, table, CATCH_UP))
    delete_last_commits(lake)
    assert values(
        await_and_read(table, events.start_distinct(log, table, CATCH_UP)), "event_id"
    ) == ["e1", "e2", "e3", "e4"]


@pytest.mark.parametrize(
    "job", [events.stream_upsert_events, events.stream_hourly_metrics]
)
def test_incremental_load_matches_full_load_for_extreme_timestamps(
    spark, lake, tmp_path, deliver, job
):
    timestamps = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    extreme_records = [
        make_log_record(offset, event_id=ts, timestamp=ts)
        for offset, ts in enumerate(timestamps * 2, 2)
    ]
    for batch in ([make_log_record(1)], extreme_records[:2], extreme_records[2:]):
        deliver(*batch)
        result_df = job(spark, str(tmp_path), lake)
    incremental_rows, full_load_rows = (
        values(df.selectExpr("string(struct(*))"))
        for df in (result_df, job(spark, str(tmp_path)))
    )
    assert incremental_rows == full_load_rows and len(full_load_rows) == 3
    assert "0000-12-31" in str(full_load_rows) and "10000-01-01" in str(full_load_rows)


def test_hourly_totals_are_not_double_counted_after_partial_write(
    spark, lake, tmp_path, deliver
):
    deliver(make_log_record(1))
    events.stream_hourly_metrics(spark, str(tmp_path), lake)
    deliver(make_log_record(2), make_log_record(3, "01-11"))
    with stopping_at(spark, r"\) SET LOCATION"), pytest.raises(StreamingQueryException):
        events.stream_hourly_metrics(spark, str(tmp_path), lake)
    totals = values(
        events.stream_hourly_metrics(spark, str(tmp_path), lake), "hour", "total_calls"
    )
    assert totals == [(at("01-10 12:00"), 2), (at("01-11"), 1)]


def test_hourly_stream_rejects_new_checkpoint_for_existing_totals(
    lake, log, deliver, tmp_path
):
    table = lake.table(gold.STREAM_HOURLY_METRICS)
    deliver(make_log_record(1))
    await_and_read(table, events.start_hourly(log, table, CATCH_UP))
    with pytest.raises(RuntimeError, match="no progress to go with them"):
        events.start_hourly(
            log, table, StreamOptions(None, str(tmp_path / "elsewhere"))
        )


def test_append_stream_table_supports_partition_pruning_by_date(lake, log, deliver):
    table = lake.table(bronze.STREAM_EVENTS)
    deliver(make_log_record(1, "01-10"), make_log_record(2, "01-11"))
    await_and_read(table, ingestion.start_events(log, table, CATCH_UP))
    for file in files_by_partition(table)[date(2024, 1, 10)]:
        Path(file.removeprefix("file:")).write_text("spoiled for the test")
    assert values(table.read().filter("record_date = '2024-01-11'"), "event_id") == [
        "e2"
    ]


def test_record_without_timestamp_is_not_dropped_as_late(lake, log, deliver):
    table = lake.table(silver.DISTINCT_EVENTS)
    deliver(
        {**make_log_record(1), "record_timestamp": datetime.fromtimestamp(-0.001, UTC)}
    )
    assert values(
        await_and_read(table, events.start_distinct(log, table, CATCH_UP)), "event_id"
    ) == ["e1"]


def test_every_record_is_either_valid_or_quarantined(lake, log, deliver):
    # The corrupt values are synthetic test data.
    deliver(
        make_log_record(0, tokens_used=-1, event_type="unheard of", extra=1),
        {**make_log_record(1), "record_value": None},
        {**make_log_record(2), "record_value": b'{"event_id": "\xff"}'},
        make_log_record(3, event_id=None, tokens_used="7"),
        make_log_record(4, cost_usd="0.5", timestamp="soon"),
        make_log_record(5, latency_ms=None, timestamp="soon"),
    )
    valid_table = lake.table(bronze.USABLE_EVENTS)
    quarantine_table = lake.table(bronze.FAULTY_RECORDS)
    quarantined_df = await_and_read(
        quarantine_table,
        *ingestion.start_sorting(log, valid_table, quarantine_table, CATCH_UP),
    )
    reasons = ["null_value", "not_json", "no_event_id", "wrong_type", "bad_timestamp"]
    assert values(quarantined_df, "record_offset", "reason") == list(
        enumerate(reasons, 1)
    )
    assert values(quarantined_df.filter("reason = 'not_json'"), "record_value") == [
        b'{"event_id": "\xff"}'
    ]
    assert values(await_and_read(valid_table), "record_offset") == [0]


def test_new_schema_version_adds_columns_without_reloading(lake, log, deliver):
    table = lake.table(bronze.STREAM_EVENTS)
    deliver(make_log_record(1, region="west"))
    assert (
        "region"
        not in await_and_read(
            table, ingestion.start_events(log, table, CATCH_UP)
        ).columns
    )
    deliver(make_log_record(2, region="east", amount=3))
    result_df = await_and_read(
        table, ingestion.start_events(log, table, CATCH_UP, version=2)
    )
    assert values(result_df, "schema_version", "region", "amount") == [
        (1, None, None),
        (2, "east", 3.0),
    ]


def test_audit_counts_records_written_per_run(lake, log, deliver, tmp_path):
    table = lake.table(bronze.STREAM_EVENTS)
    audit_df = None
    for batch in (
        [make_log_record(1)],
        [
            make_log_record(5),
            make_log_record(1, partition=1),
            make_log_record(9, topic="health-checks"),
        ],
        [],
    ):
        deliver(*batch)
        audit_df = ingestion.catch_up_and_audit(
            log, table, str(tmp_path / "progress"), audit_df
        )
    assert values(audit_df) == [
        ("user-events", 0, 2, 2, 1, 5, 1, 1, 0),
        ("user-events", 1, 1, 1, 1, 1, 0, 1, 0),
    ]
    assert (tmp_path / "progress" / table.label / "offsets").exists()


def test_landing_files_are_ingested_once_with_schema_evolution(lake, tmp_path):
    table = lake.table(bronze.LANDED_API_CALLS)
    evolved_line = '{"call_id": "2", "region": "west", "status_code": 200}'
    for day, lines in enumerate(
        ['{"call_id": "1", "latency_ms": 5}\n\n-- rotated', evolved_line, ""]
    ):
        (tmp_path / str(day)).mkdir()
        (tmp_path / str(day) / "calls.json").write_text(lines)
        result_df = await_and_read(
            table, ingestion.start_landing(str(tmp_path), table, CATCH_UP)
        )
    calls = values(
        ingestion.select_landed_calls(result_df),
        "call_id",
        "latency_ms",
        "status_code",
        "is_corrupt",
    )
    assert calls == [
        (None, None, None, True),
        ("1", 5, None, False),
        ("2", None, 200, False),
    ]
    assert ("west", evolved_line) in values(result_df, "region", "raw_line")


def test_landing_batch_replay_is_idempotent(lake, tmp_path):
    table = lake.table(bronze.LANDED_API_CALLS)
    for wait in (1, 2.5):
        (tmp_path / f"{wait}.json").write_text(f'{{"wait": {wait}}}')
        await_and_read(table, ingestion.start_landing(str(tmp_path), table, CATCH_UP))
        delete_last_commits(lake)
    assert values(
        await_and_read(table, ingestion.start_landing(str(tmp_path), table, CATCH_UP)),
        "wait",
    ) == [1.0, 2.5]


def test_chained_streams_stay_active_and_count_dropped_rows(lake, log, deliver):
    raw_table, parsed_table, parsing_log_table = map(
        lake.table, (bronze.STREAM_VALUES, silver.PARSED_VALUES, silver.PARSING_LOG)
    )
    options = StreamOptions(interval="100 milliseconds")
    queries = [
        chain.start_raw(log, raw_table, options),
        *chain.start_parsed(raw_table, parsed_table, parsing_log_table, options),
    ]
    try:
        for offset in (0, 2):
            deliver(
                make_log_record(offset),
                {**make_log_record(offset + 1), "record_value": None},
            )
            for query in queries:
                query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert await_and_read(parsed_table).count() == 2
    assert (
        values(await_and_read(parsing_log_table), "expectation", "failed_rows")
        == [("valid_json", 1)] * 2
    )
    assert (raw_table.tags()["layer"], parsed_table.tags()["layer"]) == (
        "bronze",
        "silver",
    )


def test_stream_rejects_truncate_and_restart_after_table_drop(
    spark, lake, log, deliver
):
    table = lake.table(bronze.STREAM_VALUES)
    deliver(make_log_record(1))
    await_and_read(table, chain.start_raw(log, table, CATCH_UP))
    with pytest.raises(RuntimeError, match="Only its stream"):
        table.truncate()
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(RuntimeError, match="catalog lacks"):
        chain.start_raw(log, table, CATCH_UP)
