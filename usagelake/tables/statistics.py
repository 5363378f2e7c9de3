"""Table and column statistics stored in the catalog for the optimizer."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, NumericType, VariantType

from usagelake.functions.quoting import quote_name
from usagelake.operators.reports import create_report_df

_COLUMN_STATISTICS_SCHEMA = """column_name STRING, row_count BIGINT, null_count BIGINT, distinct_count BIGINT,
    min_value DECIMAL(28,6), max_value DECIMAL(28,6)"""


def analyze_table(spark: SparkSession, table: str, with_columns: bool = False) -> None:
    """Compute the table's size and row count, and optionally statistics for all supported columns."""
    columns_clause = (
        f"FOR COLUMNS {', '.join(map(quote_name, _get_analyzable_columns(spark, table)))}"
        if with_columns
        else ""
    )
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS {columns_clause}")


def get_catalog_row_count(spark: SparkSession, table: str) -> int | None:
    """Return the catalog row count, or ``None`` if the table has changed since it was last analyzed."""
    details = {
        name: value
        for name, value, _ in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    match = re.search(r"(\d+) rows", details.get("Statistics", ""))
    return int(match.group(1)) if match else None


def get_catalog_column_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return catalog statistics, one row per column. Distinct counts are approximate; min/max are numeric-only."""
    row_count = get_catalog_row_count(spark, table)
    schema = spark.table(table).schema
    rows = []
    for name in _get_analyzable_columns(spark, table):
        describe_rows = spark.sql(
            f"DESCRIBE EXTENDED {table} {quote_name(name)}"
        ).collect()
        stats = {key: value for key, value in describe_rows if value != "NULL"}
        is_numeric = isinstance(schema[name].dataType, NumericType)
        bounds = (stats.get("min"), stats.get("max")) if is_numeric else (None, None)
        rows.append(
            (
                name,
                row_count,
                stats.get("num_nulls"),
                stats.get("distinct_count"),
                *bounds,
            )
        )
    return create_report_df(spark, rows, _COLUMN_STATISTICS_SCHEMA)


def _get_analyzable_columns(spark: SparkSession, table: str) -> list[str]:
    return [
        field.name
        for field in spark.table(table).schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
