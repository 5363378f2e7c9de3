"""Fault injection helpers for crashing a job at a chosen statement and checking which files it changed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_set

from usagelake.tables.table import Table

# Patterns for the SQL statements a table issues during a partition swap, in execution order.
PARTITION_SWAP_PATTERNS = [
    r"` SET LOCATION",
    r"ADD PARTITION",
    r"\) SET LOCATION",
    r"DROP PARTITION",
]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(spark: SparkSession, pattern: str) -> Iterator[None]:
    """Raise ``SimulatedCrash`` instead of executing any SQL statement that matches ``pattern``."""
    original_sql = spark.sql

    def patched_sql(statement: str):
        if re.search(pattern, statement):
            raise SimulatedCrash(statement)
        return original_sql(statement)

    with patch.object(spark, "sql", patched_sql):
        yield


def files_by_partition(table: Table) -> dict:
    files_df = (
        table.read()
        .groupBy(table.spec.partition_by)
        .agg(collect_set("_metadata.file_path"))
    )
    return {partition: set(paths) for partition, paths in files_df.collect()}


def rewritten(before: dict, after: dict) -> set:
    return {
        partition
        for partition in {*before, *after}
        if before.get(partition) != after.get(partition)
    }
