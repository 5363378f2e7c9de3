"""Helpers for quoting Spark SQL identifiers and string literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_named(name: str) -> Column:
    """Return a top-level column by name, even if the name contains dots or backticks."""
    return col(quote_name(name))
