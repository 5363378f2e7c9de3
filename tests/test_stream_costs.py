"""Test that micro-batch I/O scales with batch size rather than table size."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest

from usagelake import Lakehouse
from usagelake.sources.message_log import ArchivedLog
from usagelake.streaming import chain, events
from usagelake.streaming.sinks import CATCH_UP, await_streams
from usagelake.tables import bronze, gold, silver

HISTORY_SECONDS = 2 * 86_400
SMALL_HISTORY_ROWS = 20_000


@contextmanager
def logged_bytes(spark, folder):
    """Yield a counter of bytes read and written by all tasks in the block, populated on exit from Spark's event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_location_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *log_location_args, conf, context.hadoopConfiguration()
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Bytes Read"]
            totals["written"] += metrics["Output Metrics"]["Bytes Written"]


def append_records(log, seconds_df, first_offset):
    """Append one log record per input row. IDs are hashes of the second, so equal seconds produce equal IDs."""
    event_expr = """named_struct('event_id', md5(string(second)), 'user_id', md5(string(-second)), 'event_type', 'request',
        'timestamp', timestamp_seconds(second))"""
    seconds_df.selectExpr(
        f"{first_offset} + id AS record_offset",
        "'user-events' AS topic",
        f"{int(first_offset == 0)} AS record_partition",
        "timestamp_seconds(second) AS record_timestamp",
        f"binary(to_json({event_expr})) AS record_value",
    ).write.parquet(log.location, "append")


def with_small_slabs(spec):
    return replace(spec, slab_rows=SMALL_HISTORY_ROWS // 2)


def start_clean(log, table, options):
    raw_table = table.lake.table(bronze.STREAM_VALUES)
    await_streams(chain.start_raw(log, raw_table, options))
    return chain.start_clean(
        raw_table, table, table.lake.table(silver.EXPECTATION_LOG), options
    )


@pytest.mark.parametrize(
    ("start", "spec"),
    [
        (events.start_latest, with_small_slabs(silver.LATEST_EVENTS)),
        (start_clean, with_small_slabs(silver.STREAM_CLEAN_EVENTS)),
        (
            partial(events.start_distinct, memory=timedelta(minutes=1)),
            with_small_slabs(silver.DISTINCT_EVENTS),
        ),
        (events.start_hourly, gold.STREAM_HOURLY_METRICS),
    ],
    ids=["latest", "clean", "distinct", "hourly"],
)
def test_batch_io_less_than_doubles_when_table_grows_tenfold(
    spark, configure, tmp_path_factory, record_property, start, spec
):
    # Vectored reads run on other threads, so task input metrics would not count them.
    configure({"parquet.hadoop.vectored.io.enabled": False})
    io_totals = []
    for history_rows in (SMALL_HISTORY_ROWS, 10 * SMALL_HISTORY_ROWS):
        folder = tmp_path_factory.mktemp("costs")
        log = ArchivedLog(spark, str(folder / "log"))
        table = Lakehouse.scratch(spark).table(spec)
        append_records(
            log,
            spark.range(history_rows).selectExpr(
                "id", f"id * {HISTORY_SECONDS} / {history_rows} AS second"
            ),
            0,
        )
        await_streams(start(log, table, CATCH_UP))

        # One record reuses the ID of the oldest event; the rest are new events.
        second_expr = f"double(sign(id) * {HISTORY_SECONDS} + id) AS second"
        append_records(
            log,
            spark.range(100, numPartitions=1).selectExpr("id", second_expr),
            history_rows,
        )
        with logged_bytes(spark, folder) as batch_io:
            await_streams(start(log, table, CATCH_UP))
        io_totals.append(batch_io)
    record_property("bytes", io_totals)
    assert all(
        0 < io_totals[1][metric] < 2 * io_totals[0][metric]
        for metric in ("read", "written")
    ), io_totals
