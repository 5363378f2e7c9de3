"""Incremental load strategies. Each is idempotent, so a rerun does not write duplicates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from usagelake.functions.dates import in_utc
from usagelake.operators.joins import skew_join, null_safe_anti_join
from usagelake.operators.numbering import with_row_number
from usagelake.storage import materialize_measured
from usagelake.tables.table import APPENDING_AFTER, Table


@contextmanager
def high_water_mark(
    table: Table, column: str, greatest: Callable[[], Any] | None = None
) -> Iterator[Any]:
    """Yield the table's maximum value of ``column``, or ``None``, to a block that appends rows above it.

    Appends are not atomic: they become visible file by file, so an interrupted one could advance the mark past
    unwritten rows. The mark is therefore saved as a table tag until the block completes. If the next load still
    finds the tag, it first deletes all rows above the saved mark.

    Pass ``greatest`` to compute the mark when there is a cheaper way than scanning the column.
    """
    if (
        table.exists()
        and (saved_mark_hex := table.tags().get(APPENDING_AFTER)) is not None
    ):
        roll_back_to_mark(table, column, bytes.fromhex(saved_mark_hex).decode())
    mark = greatest() if greatest else table.greatest(column)
    if mark is not None:
        # Hex-encode the mark because Spark redacts properties containing words like "token" or "url".
        table.set_tags(**{APPENDING_AFTER: str(mark).encode().hex()})
    yield mark
    if table.exists():
        table.remove_tag(APPENDING_AFTER)


def load_incremental(
    table: Table,
    df: DataFrame,
    column: str,
    key: Sequence[str] = (),
    greatest: Callable[[], Any] | None = None,
) -> int:
    """Append the rows above the table's ``high_water_mark``, its maximum value of ``column``.

    If ``key`` is given, rows equal to the mark are also loaded, unless their key already exists at the mark.
    If there is no mark, the table is overwritten with ``df``. Late-arriving rows below the mark are never loaded;
    use a merge if they matter.
    """
    with high_water_mark(table, column, greatest) as mark:
        if mark is None:
            return table.overwrite(df)
        new_df, is_at_mark = df.filter(col(column) > mark), col(column) == mark
        if key:
            new_df = new_df.union(
                null_safe_anti_join(
                    df.filter(is_at_mark), table.read().filter(is_at_mark), key
                )
            )
        return table.append(new_df)


def summarize_source_files(df: DataFrame) -> DataFrame:
    """Return one row per ``_source_file`` with its earliest ingest time (``arrived_at``) and ``row_count``."""
    aggregations = F.min("_ingest_timestamp").alias("arrived_at"), count("*").alias(
        "row_count"
    )
    return materialize_measured(df.groupBy("_source_file").agg(*aggregations))


def load_new_files(
    table: Table,
    ledger: Table,
    df: DataFrame,
    candidate_files_df: DataFrame | None = None,
    run: int = 1,
) -> int:
    """Load rows from source files that are not yet in the ledger, then record those files in it.

    ``candidate_files_df`` restricts the load to a subset of the ``summarize_source_files`` output. Data ingested
    before the earliest new file is not read.

    The table is partitioned by ``load_run``, the greater of ``run`` and the ledger's next run number. A run that
    fails before updating the ledger is retried under the same number, which overwrites its partial output.
    """
    files_df = (
        summarize_source_files(df) if candidate_files_df is None else candidate_files_df
    )
    last_run = ledger.greatest("load_run") or 0
    if last_run:
        files_df = files_df.join(ledger.read(), "_source_file", "left_anti")
    run = max(run, last_run + 1)
    df = table.with_generated(df.withColumn("load_run", lit(run)))
    first_arrival = in_utc(files_df.agg(F.min("arrived_at")).first()[0])
    if first_arrival is None:
        table.create(df.schema)
        return 0

    new_df = skew_join(
        df.filter(col("_ingest_timestamp") >= first_arrival),
        files_df,
        ["_source_file"],
        "left_semi",
    )
    # Skip the shuffle, since all rows go to the same table partition.
    rows_written = table.replace_partitions(new_df, [run], distribute=False)
    entries_df = ledger.with_generated(files_df.withColumn("load_run", lit(run)))
    ledger.overwrite(ledger.read().unionByName(entries_df) if last_run else entries_df)
    return rows_written


def assign_surrogate_keys(
    table: Table, members_df: DataFrame, natural_key: Sequence[str], key: str
) -> int:
    """Append new dimension members with sequential surrogate keys. Existing keys never change.

    ``members_df`` must have one row per natural key. Its other columns are written along with the new keys.
    """
    max_key = table.greatest(key)
    if max_key is not None:
        members_df = null_safe_anti_join(members_df, table.read(), natural_key)
    return table.append(
        with_row_number(members_df, natural_key, key, start=(max_key or 0) + 1)
    )


def roll_back_to_mark(table: Table, column: str, mark: str) -> None:
    """Roll back an interrupted append, including files in partitions it never registered in the catalog."""
    if table.spec.partition_by:
        table.spark.catalog.recoverPartitions(table.name)
    table.refresh()
    table.delete(col(column) > lit(mark).cast(table.read().schema[column].dataType))
