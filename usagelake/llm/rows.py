"""Helpers for keying documents and joining per-document results back to the input rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from usagelake.functions.quoting import column_named

# Join key for intermediate results. The hash distinguishes texts whose id is null or duplicated.
ROW_KEY = ("id", "text_hash")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column_named(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(id_col: str, text_col: str) -> list[Column]:
    return [
        column_named(id_col).alias("id"),
        xxhash64(sanitize_text(text_col)).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the sanitized ``text``."""
    return docs.select(
        *row_key(id_col, text_col), sanitize_text(text_col).alias("text")
    )


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str, how: str = "left"
) -> DataFrame:
    """Join ``results`` (at most one row per ``ROW_KEY``) to the documents, overwriting columns with the same names.

    Spark broadcasts ``results`` if it is below the session's broadcast threshold. Otherwise it shuffles the document
    columns that are needed downstream, and splits partitions skewed by heavily duplicated rows across multiple tasks.
    """
    join_key = temp_column_name()
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    keyed_docs = docs.withColumn(join_key, struct(*row_key(id_col, text_col))).drop(
        *result_columns
    )
    return keyed_docs.join(
        results.select(struct(*ROW_KEY).alias(join_key), *result_columns), join_key, how
    ).drop(join_key)
