from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.comparison import assert_equals_sql, run_sql
from tests.samples import at, values
from tests.stopping import SimulatedCrash, files_by_partition, rewritten, stopping_at
from usagelake import TableSpec
from usagelake.plain_sql import get_sql_by_name
from usagelake.plans import maintenance
from usagelake.tables.maintenance import cluster, compact, summarize_files, tidy
from usagelake.tables.retention import RETENTION, expire_files

BASE_SPEC = TableSpec("sandbox", "things")
PARTITIONED = replace(BASE_SPEC, partition_by="part")


def file_ranges(table, *agg_exprs):
    return (
        table.read()
        .groupBy("_metadata.file_path")
        .agg(*map(expr, agg_exprs))
        .drop("file_path")
    )


def test_compaction_merges_only_small_files_and_recovers_from_crash(spark, lake):
    table = lake.table(PARTITIONED)
    df = spark.range(90).selectExpr("id", "int(nullif(id % 3, 0)) AS part")
    table.append(df)
    table.append(df.filter("part IS DISTINCT FROM 2"))
    rows_before = values(table.read())
    files_before = files_by_partition(table)
    with stopping_at(spark, r"null\) SET LOCATION"), pytest.raises(SimulatedCrash):
        compact(table)
    assert values(table.read()) == rows_before
    compact(table)
    assert values(table.read()) == rows_before
    assert values(summarize_files(table), "part", "files") == [
        (None, 1),
        (1, 1),
        (2, 1),
    ]
    assert rewritten(files_before, files_by_partition(table)) == {None, 1}


@pytest.mark.parametrize("spec", [BASE_SPEC, PARTITIONED])
def test_compaction_splits_large_partition_by_target_file_size(spark, lake, spec):
    table = lake.table(spec)
    df = spark.range(40_000, numPartitions=20).selectExpr(
        "xxhash64(id) AS n", "1 AS part"
    )
    table.overwrite(df, distribute=False)
    target_bytes = summarize_files(table).first().bytes // 4 + 1
    compact(table, target_bytes)
    file_sizes = values(file_ranges(table, "max(_metadata.file_size)"))
    assert len(file_sizes) == 4 and max(file_sizes) < 1.2 * target_bytes
    assert table.read().distinct().count() == 40_000


def test_z_order_enables_data_skipping_on_either_column(spark, lake):
    table = lake.table(BASE_SPEC)
    table.overwrite(
        spark.range(40_000).selectExpr(
            "id", "pow(id % 199, 5) AS lopsided", "hex(id % 211) AS text"
        )
    )
    rows_before = values(table.read())
    cluster(table, ["lopsided", "text"], min_files=64)
    assert values(table.read()) == rows_before
    for column in ("lopsided", "text"):
        ranges = values(file_ranges(table, f"min({column})", f"max({column})"))
        filter_values = values(table.read().select(column).distinct())
        files_scanned = sum(
            low <= value <= high for value in filter_values for low, high in ranges
        )
        assert files_scanned / (len(filter_values) * len(ranges)) < 0.3


def test_table_clustered_by_two_columns_is_written_in_z_order(
    spark, lake, configure, many_tasks
):
    configure({"spark.sql.shuffle.partitions": 64})
    table = lake.table(replace(BASE_SPEC, cluster_by=("day", "model")))
    table.overwrite(
        spark.range(40_000).selectExpr("id", "id % 199 AS day", "id % 53 AS model")
    )
    for column in table.spec.cluster_by:
        ranges = values(file_ranges(table, f"min({column})", f"max({column})"))
        assert sum(low <= 20 <= high for low, high in ranges) < 0.3 * len(ranges)


def test_file_listings_do_not_read_file_contents(spark, lake):
    table = lake.table(PARTITIONED)
    table.overwrite(
        spark.sql("SELECT 1 AS id, explode(array('a+b/c=100% d', NULL)) AS part")
    )
    for file in Path(table.folder.removeprefix("file:")).rglob("*.parquet"):
        file.write_text("spoiled for the test")
    assert values(summarize_files(table)) == [(None, 1, 20), ("a+b/c=100% d", 1, 20)]
    assert values(expire_files(table), "status") == ["in_use", "in_use"]


def test_tidy_compacts_only_partitions_written_by_current_run(spark, lake):
    df = spark.range(2).selectExpr("id", "int(id) AS part")
    for _ in range(2):
        lake.table(PARTITIONED).append(df)
    table = lake.table(PARTITIONED)
    table.append(df.filter("part = 1"))
    tidy(table)
    assert values(summarize_files(table), "part", "files") == [(0, 2), (1, 1)]


def test_clustering_distributes_skewed_key_across_files(spark, lake, many_tasks):
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 50) AS a", "if(id % 2 = 0, -1, id % 7) AS b"
    )
    table = lake.table(replace(BASE_SPEC, cluster_by=("a",)))
    table.overwrite(df)
    assert max(values(file_ranges(table, "count(*)"))) < 2_000
    ranges = [
        bounds
        for bounds in values(file_ranges(table, "min(a)", "max(a)"))
        if bounds[0] is not None
    ]
    assert all(
        previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
    )
    cluster(table, ["a", "b"])
    assert max(values(file_ranges(table, "count(*)"))) < 1_000


def test_replaced_files_are_removed_only_after_retention_period(spark, lake):
    table = lake.table(BASE_SPEC)
    noon = at("03-01 12:00")
    for row_count, now in (
        (1, noon - timedelta(days=99)),
        (2, noon),
        (0, noon + timedelta(hours=1)),
    ):
        table.overwrite(spark.range(row_count, numPartitions=1))
        expire_files(table, now=now)
    assert values(expire_files(table, now=noon + RETENTION), "status") == [
        "in_use",
        "retained",
        "retained",
    ]

    inventory = values(
        expire_files(table, now=noon + RETENTION + timedelta(seconds=1)),
        "file",
        "status",
    )
    assert [status for _, status in inventory] == ["removed", "retained", "in_use"]
    assert [
        Path(table.folder.removeprefix("file:"), file).exists() for file, _ in inventory
    ] == [False, True, True]


def test_expired_files_from_other_runs_or_in_active_directories_are_listed_but_not_removed(
    spark, lake
):
    df = spark.range(2).selectExpr("id", "int(id) AS part")
    lake.table(PARTITIONED).overwrite(df)
    table = lake.table(PARTITIONED)
    table.overwrite(df)
    table.replace_partitions(df, [0])
    expire_files(table, now=at("01-01"))
    inventory = values(expire_files(table, now=at("03-01")), "file", "status")
    assert [status for _, status in inventory] == [
        "expired",
        "expired",
        "expired",
        "in_use",
        "in_use",
    ]
    assert all(
        Path(table.folder.removeprefix("file:"), file).exists() for file, _ in inventory
    )


def test_restaging_retains_replaced_files(spark, lake, small_inputs):
    for _ in range(2):
        inventory = values(
            maintenance.restage_users(spark, small_inputs, lake), "file", "status"
        )
    assert [status for _, status in inventory] == ["retained", "in_use"]


def test_audit_log_compaction_preserves_rows(spark, awkward_inputs):
    daily_summary_df = maintenance.compact_audit_logs(spark, awkward_inputs)
    expected_sql = """
        SELECT timezone('UTC', log_timestamp)::DATE AS log_date, count(*) AS row_count,
            count(DISTINCT log_id) AS distinct_logs, sum(response_time_ms)::BIGINT AS total_response_ms,
            1 AS files_after
        FROM raw_audit_logs GROUP BY log_date"""
    assert_equals_sql(
        daily_summary_df.drop("files_before"), awkward_inputs, expected_sql
    )
    assert max(values(daily_summary_df, "files_before")) == 3


@pytest.mark.parametrize("inputs", ["medium_inputs", "awkward_inputs"])
def test_column_statistics_match_event_fact_table(spark, request, inputs):
    data = request.getfixturevalue(inputs)
    fact = run_sql(data, get_sql_by_name("build_fact")).to_pydict()
    column_stats = values(maintenance.column_statistics(spark, data))
    assert [row[0] for row in column_stats] == sorted(fact)
    for column, row_count, null_count, distinct_count, *bounds in column_stats:
        distinct = set(fact[column]) - {None}
        assert (row_count, null_count) == (len(fact[column]), fact[column].count(None))
        assert distinct_count == pytest.approx(len(distinct), rel=0.2, abs=2)
        assert bounds == (
            [None, None]
            if isinstance(min(distinct), str)
            else [min(distinct), max(distinct)]
        )
