"""Helpers for comparing a job's output with a reference SQL query."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def assert_equals_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that schema and rows match, ignoring row order and small float differences. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    float_mask = [pa.types.is_floating(column.type) for column in actual.schema]
    actual_rows = _split_exact_and_float_values(actual, float_mask)
    expected_rows = _split_exact_and_float_values(expected, float_mask)

    actual_counts, expected_counts = (
        Counter(exact_values for exact_values, _ in rows)
        for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} like {unexpected[:3]} for {len(missing)} like {missing[:3]}"
    for (exact_values, actual_floats), (_, expected_floats) in zip(
        sorted(actual_rows), sorted(expected_rows)
    ):
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        ), exact_values
    return len(actual_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(column_type: pa.DataType) -> str:
        if pa.types.is_timestamp(column_type) and column_type.tz:
            return "instant"
        return (
            f"list of {column_type.value_type}"
            if pa.types.is_list(column_type)
            else str(column_type)
        )

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _split_exact_and_float_values(
    table: pa.Table, float_mask: list[bool]
) -> list[tuple[str, tuple[float, ...]]]:
    """Split each row into the repr of its non-float values and a tuple of its floats, with null floats as -inf."""
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return [
        (
            repr([value for value, is_float in zip(row, float_mask) if not is_float]),
            tuple(
                -math.inf if value is None else value
                for value, is_float in zip(row, float_mask)
                if is_float
            ),
        )
        for row in zip(*(column.to_pylist() for column in columns))
    ]
