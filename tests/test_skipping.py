"""Test range-clustered tables and data skipping metrics."""

from dataclasses import replace

import pytest

from tests.comparison import assert_equals_sql, run_sql
from tests.samples import values
from tests.stopping import SimulatedCrash, stopping_at
from usagelake import TableSpec
from usagelake.plain_sql import get_sql_by_name
from usagelake.plans.maintenance import GOLD_CLUSTERING_SPECS, cluster_gold_tables
from usagelake.tables.skipping import measure_data_skipping, overwrite_range_clustered
from usagelake.tables.statistics import get_catalog_row_count

BASE_SPEC = TableSpec("sandbox", "things")


def test_scan_share_is_averaged_over_distinct_values(spark, lake):
    table = lake.table(BASE_SPEC)
    for file_values in ("1, 1, 9, NULL", "3, 4, 4", "9", "NULL, NULL"):
        table.append(
            spark.sql(
                f"SELECT int(n) AS n FROM explode(array({file_values})) AS t(n)"
            ).coalesce(1)
        )
    rows_scanned_by_value = {1: 4, 3: 7, 4: 7, 9: 5}
    assert values(measure_data_skipping(table, "n")) == [
        ("n", 10, 3, 4, 4, pytest.approx(sum(rows_scanned_by_value.values()) / 40))
    ]


@pytest.mark.parametrize(
    "a, b",
    [
        ("id % 16", "hex(id % 16)"),
        (
            "if(id % 10 > 0, 0, id % 17)",
            "if(id % 3 = 0, NULL, timestamp_micros(id % 19))",
        ),
        ("date_from_unix_date(int(id % 31 * 300000 - 900000))", "if(id < 15, id, 99)"),
    ],
    ids=["correlated", "hot_and_null", "far_dates"],
)
def test_clustering_enables_skipping_on_either_column_and_limits_rows_per_file(
    spark, lake, a, b
):
    table = lake.table(BASE_SPEC)
    df = spark.range(4_000).selectExpr("id", f"{a} AS a", f"{b} AS b")
    overwrite_range_clustered(table, df, ["a", "b"], file_rows=400)
    assert values(table.read(), "id") == list(range(4_000))
    assert (
        max(values(table.read().groupBy("_metadata.file_path").count(), "count")) < 480
    )
    assert all(
        measure_data_skipping(table, column).first().scan_share < 0.35
        for column in "ab"
    )


def test_interrupted_rewrite_preserves_all_rows(spark, lake):
    table = lake.table(replace(BASE_SPEC, partition_by="part"))
    df = spark.range(90).selectExpr("id", "int(id % 2) AS part")
    table.overwrite(df)
    with stopping_at(spark, r"'1'\) SET LOCATION"), pytest.raises(SimulatedCrash):
        overwrite_range_clustered(table, df, ["part", "id"])
    assert values(table.read()) == values(df)


def test_clustered_gold_tables_match_reference_sql(spark, lake, medium_inputs):
    report = {
        row[:2]: row
        for row in cluster_gold_tables(spark, medium_inputs, lake).collect()
    }
    assert len(report) == 10
    for name, (spec, columns) in GOLD_CLUSTERING_SPECS.items():
        table = lake.table(spec)
        expected = run_sql(medium_inputs, get_sql_by_name(name))
        assert_equals_sql(
            table.read().select(*expected.column_names),
            medium_inputs,
            get_sql_by_name(name),
        )
        assert get_catalog_row_count(spark, table.name) == len(expected)
        for column in columns:
            row, distinct_count = report[name, column], len(
                expected[column].drop_null().unique()
            )
            assert row[2:5] == (
                len(expected),
                expected[column].null_count,
                distinct_count,
            )
            assert row.scan_share <= 0.5
