"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, row_number, struct

# Ties of at least this many rows are flagged as disputed, which caps the rows each task shuffles per key.
LARGE_TIE_THRESHOLD = 100


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null key values are treated as equal.

    Spark plans this as a window group limit that also runs before the shuffle, so each task shuffles at most one
    row per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, compared left to right with nulls lowest."""
    return first_per_key(df, key, [desc_nulls_last(column) for column in order_by])


def greatest_per_key_with_tie_flag(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Deduplicate in one shuffle like ``greatest_per_key``, flagging ties the caller must resolve as ``disputed``.

    A key is disputed if its top-ranked rows differ in ``compare_columns``, or if so many rows tie that the window
    group limit, which caps hot keys before the shuffle, may have dropped a conflicting row.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order_by))
    top_rows = df.withColumn("_rank", row_number().over(window)).filter(
        col("_rank") <= LARGE_TIE_THRESHOLD
    )
    # For the first row of a key, this range frame contains exactly the rows that tie with it.
    ties = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = struct(*compare_columns)
    disputed = (F.min(values).over(ties) != F.max(values).over(ties)) | (
        count("*").over(ties) == LARGE_TIE_THRESHOLD
    )
    return top_rows.withColumn("disputed", disputed).filter("_rank = 1").drop("_rank")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their row count in ``duplicates``."""
    value_counts = (
        df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("duplicates"))
    )
    return value_counts.filter("duplicates > 1")
