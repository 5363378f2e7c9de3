"""Test table merges against a reference dictionary that receives the same changes."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.samples import at, executed_plan, make_df, values
from tests.stopping import SimulatedCrash, files_by_partition, stopping_at
from usagelake import TableSpec, storage
from usagelake.tables.maintenance import compact
from usagelake.tables.merging import merge, prepare_merge

COLUMNS = "key INT, version INT, part INT"
BASE_SPEC = TableSpec("sandbox", "things")
PARTITIONED = replace(BASE_SPEC, partition_by="part")


@pytest.mark.parametrize("spec", [BASE_SPEC, PARTITIONED])
def test_merge_inserts_moves_and_deletes_rows(spark, lake, many_tasks, spec):
    rng, table, expected = random.Random(4), lake.table(spec), {}
    for _ in range(3):
        keys = [None, *rng.sample(range(12), 6)]
        changes = [
            (key, rng.choice([-1, 1, 2]), rng.choice([None, 1, 2, 3, 4]))
            for key in keys
        ]
        merge(
            table, make_df(spark, COLUMNS, *changes), ["key"], keep=col("version") > 0
        )
        expected |= {change[0]: change for change in changes}
        assert values(table.read()) == values(
            make_df(spark, COLUMNS, *(row for row in expected.values() if row[1] > 0))
        )


@pytest.mark.parametrize("spec", [BASE_SPEC, PARTITIONED])
def test_ordered_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, lake, many_tasks, spec
):
    rng, table = random.Random(6), lake.table(spec)
    rows = [
        (rng.choice([None, *range(8)]), version, rng.choice([None, 1, 2, 3]))
        for version in range(36)
    ]
    latest_by_key = {row[0]: row for row in rows}
    rng.shuffle(rows)
    for batch in range(3):
        merge(
            table,
            make_df(spark, COLUMNS, *rows[batch::3]),
            ["key"],
            order=[desc("version")],
        )
    assert values(table.read()) == values(
        make_df(spark, COLUMNS, *latest_by_key.values())
    )


def test_insert_only_partition_keeps_existing_files(spark, lake):
    table = lake.table(PARTITIONED)
    table.overwrite(make_df(spark, COLUMNS, (1, 1, 1), (2, 1, 2), (3, 1, 2)))
    files_before = files_by_partition(table)
    assert merge(table, make_df(spark, COLUMNS, (4, 1, 1), (2, 2, 2)), ["key"]) == 3
    files_after = files_by_partition(table)
    assert files_before[1] < files_after[1] and not files_before[2] & files_after[2]


def test_small_merge_avoids_target_shuffle_and_removes_scratch_files(
    spark, lake, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    table = lake.table(PARTITIONED)
    df = spark.range(100_000).selectExpr("xxhash64(id) AS key", "int(id % 2) AS part")
    table.overwrite(df)
    pending_merge = prepare_merge(table, df.filter("key % 1000 = 0"), ["key"])
    assert "hashpartitioning" not in executed_plan(pending_merge.rows)
    pending_merge.apply()
    assert table.read().count() == 100_000
    assert not storage.exists(spark, pending_merge.scratch.location)


def test_late_update_does_not_scan_intervening_partitions(spark, lake):
    table = lake.table(replace(BASE_SPEC, partition_by="day", dated_by="time"))
    schema = "time TIMESTAMP, version INT"
    table.overwrite(
        make_df(spark, schema, (None, 1), *((at(f"01-0{day}"), 1) for day in (1, 2, 3)))
    )
    for file in files_by_partition(table)[date(2024, 1, 2)]:
        Path(file.removeprefix("file:")).write_text("spoiled for the test")
    merge(
        table,
        make_df(spark, schema, (None, 2), (at("01-01"), 2), (at("01-03"), 2)),
        ["time"],
    )
    assert values(
        table.read().filter("day IS DISTINCT FROM DATE '2024-01-02'"), "version"
    ) == [2, 2, 2]


def test_retry_deduplicates_row_left_in_two_partitions_by_crash(spark, lake):
    table = lake.table(PARTITIONED)
    moved_df = make_df(spark, COLUMNS, (1, 2, 2))
    table.overwrite(make_df(spark, COLUMNS, (1, 1, 1)))
    with stopping_at(spark, "DROP PARTITION"), pytest.raises(SimulatedCrash):
        merge(table, moved_df, ["key"], order=[desc("version")])
    assert table.read().count() == 2
    merge(table, moved_df, ["key"], order=[desc("version")])
    assert values(table.read()) == [(1, 2, 2)]


def test_merge_compact_and_delete_support_dates_outside_python_range(spark, lake):
    table = lake.table(replace(BASE_SPEC, partition_by="day", dated_by="time"))
    df = spark.sql(
        "SELECT 1 AS key, explode(array(TIMESTAMP '0000-12-31', TIMESTAMP '+10000-01-01', now())) AS time"
    )
    for changes_df in (
        df,
        df.filter("year(time) IN (0, 10000)"),
        df.withColumn("key", lit(2)),
    ):
        merge(table, changes_df, ["key", "time"])
    assert table.partitions.last_day() == "+10000-01-01"
    compact(table)
    table.delete(col("key") == 1)
    assert values(table.read(), "key") == [2, 2, 2]


def test_high_volume_day_is_split_into_range_partitions_and_update_rewrites_only_one(
    spark, lake
):
    table = lake.table(
        replace(BASE_SPEC, partition_by="slab", dated_by="time", slab_rows=100)
    )
    df = spark.range(400).selectExpr("id", "timestamp_seconds(id) AS time")
    for predicate in ("id < 270", "id BETWEEN 270 AND 279", "id >= 280"):
        merge(table, df.filter(predicate), ["time"])
    assert values(table.read().groupBy("slab").count()) == [
        (0, 90),
        (1, 90),
        (2, 100),
        (3, 60),
        (4, 60),
    ]
    assert merge(table, df.filter("id = 100"), ["time"]) == 90
    assert values(table.read(), "id") == list(range(400))


def test_merge_matches_rows_across_many_date_partitions(spark, lake):
    table = lake.table(replace(BASE_SPEC, partition_by="day", dated_by="time"))
    timestamps_df = spark.range(80).selectExpr(
        "timestamp_seconds(id * id * 999) AS time"
    )
    for version in (1, 2):
        merge(table, timestamps_df.withColumn("v", lit(version)), ["time"])
    assert values(table.read(), "v") == [2] * 80
