"""Merge upserts and deletes into a table by key.

Parquet files are immutable, so partitions with updated or deleted rows must be rewritten. Insert-only partitions
have new files appended, and all other partitions are untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import first, lit

from usagelake.operators.dedup import first_per_key
from usagelake.operators.joins import null_safe_semi_join, null_safe_anti_join
from usagelake.storage import ScratchPath, materialize_measured, get_shared_dir
from usagelake.tables.periods import read_time_ranges, assign_time_buckets
from usagelake.tables.table import Table


@dataclass(frozen=True)
class MergePlan:
    """A merge that has been planned but not yet applied.

    Attributes:
        rows: Table contents after the merge. Filters on the partition column still prune partitions.
        arriving: Subset of ``rows`` that is inserted or updated by the changes.
        leaving: Existing rows that are replaced or deleted.
        partitions: Affected partitions, or ``None`` for a full overwrite.
        extended: Affected partitions that already exist and only receive inserts.
        scratch: Temporary directory for intermediate results, removed once the merge is applied.
    """

    table: Table
    rows: DataFrame
    arriving: DataFrame
    leaving: DataFrame
    partitions: frozenset[str | None] | None = None
    extended: frozenset[str | None] = frozenset()
    scratch: ScratchPath | None = None

    def apply(self) -> int:
        """Apply the merge and return the number of rows written. The plan's DataFrames cannot be read afterwards."""
        try:
            return self._write()
        finally:
            if self.scratch:
                self.scratch.remove()

    def _write(self) -> int:
        table = self.table
        if self.partitions is None:
            return table.overwrite(self.rows)
        rows_written = 0
        if partitions_to_rewrite := self.partitions - self.extended:
            rows_written += table.replace_partitions(self.rows, partitions_to_rewrite)
        if self.extended:
            rows_written += table.append(
                self.arriving.filter(table.partitions.among(self.extended))
            )
        return rows_written


def merge(
    table: Table,
    changes_df: DataFrame,
    key: Sequence[str],
    *,
    keep: Column | str = "true",
    order: Sequence[Column | str] = (),
    candidates: DataFrame | None = None,
) -> int:
    """Merge the changes into the table on ``key`` and return the number of rows written. Key matching is null-safe.

    If a merge is interrupted after writing only some partitions, rerun it with the same changes to complete it.

    Finding the matching rows requires a scan of the table's key columns. If the key includes the table's
    ``dated_by`` column, the scan is pruned to the time ranges of the changes.

    Args:
        changes_df: Source rows. Must be unique per key unless ``order`` is given to deduplicate them.
        keep: Upsert condition. A change that does not satisfy it deletes the row with its key.
        order: Sort order over a key's changes and its existing row. The first row is kept, regardless of arrival
            order. If omitted, a change always replaces the existing row.
        candidates: Subset of the table to search. Must contain all existing rows for the changed keys.
    """
    if _is_empty_in_catalog(table) and not table.spec.slab_rows:
        return _plan_initial_load(
            table, _deduplicate_changes(table, changes_df, key, order).filter(keep)
        ).apply()
    return prepare_merge(
        table, changes_df, key, keep=keep, order=order, candidates=candidates
    ).apply()


def insert(table: Table, df: DataFrame) -> int:
    """Insert rows from a query that reads the target table. If interrupted, all rows written so far are visible."""
    scratch = ScratchPath(table.spark, get_shared_dir(table.spark))
    df = assign_time_buckets(
        table, materialize_measured(table.with_generated(df), scratch.location)
    )
    affected_partitions = table.partitions.values_in(df)
    return MergePlan(
        table,
        df,
        df,
        df.limit(0),
        affected_partitions,
        affected_partitions & table.partitions.stored(),
        scratch,
    ).apply()


def prepare_merge(
    table: Table,
    changes_df: DataFrame,
    key: Sequence[str],
    *,
    keep: Column | str = "true",
    order: Sequence[Column | str] = (),
    candidates: DataFrame | None = None,
) -> MergePlan:
    """Plan a ``merge`` without applying it, for callers that need to act on the plan first.

    The changes and the keys they supersede are materialized so that the optimizer has accurate size statistics.
    When they are small enough to broadcast, the target rows are joined without being shuffled by key.
    """
    scratch = ScratchPath(table.spark, get_shared_dir(table.spark))
    changes_df = assign_time_buckets(
        table,
        materialize_measured(
            _deduplicate_changes(table, changes_df, key, order), scratch.location
        ),
    )
    if _is_empty_in_catalog(table):
        return replace(
            _plan_initial_load(table, changes_df.filter(keep)), scratch=scratch
        )

    target_df = table.read()
    partition_column = table.spec.partition_by
    time_column = table.spec.dated_by
    if candidates is None:
        candidates = (
            read_time_ranges(table, changes_df, time_column, time_column)
            if time_column in key
            else target_df
        )
    matched_df = null_safe_semi_join(candidates, changes_df, key)
    resolved_df = (
        _resolve_matches(matched_df, changes_df, key, order)
        if order
        else matched_df.withColumn("_stands", lit(False))
    )
    key_and_partition_columns = (
        name for name in target_df.columns if name in (*key, partition_column)
    )
    matched_keys_df = materialize_measured(
        resolved_df.select(*key_and_partition_columns, "_stands"), scratch.location
    )
    if order:
        changes_df = null_safe_anti_join(
            changes_df, matched_keys_df.filter("_stands"), key
        )
    upserts_df = changes_df.filter(keep).select(*target_df.columns)
    superseded_df = matched_keys_df.filter("NOT _stands")
    merged_df = null_safe_anti_join(target_df, superseded_df, key).union(upserts_df)
    if not partition_column:
        return MergePlan(
            table,
            merged_df,
            upserts_df,
            null_safe_semi_join(target_df, superseded_df, key),
            scratch=scratch,
        )

    partition_value = table.partitions.as_text()
    partition_changes = (
        superseded_df.select(partition_value, lit(True))
        .union(upserts_df.select(partition_value, lit(False)))
        .distinct()
        .collect()
    )
    affected_partitions = frozenset(partition for partition, _ in partition_changes)
    partitions_to_rewrite = {
        partition for partition, has_removals in partition_changes if has_removals
    }
    removed_df = null_safe_semi_join(
        target_df.filter(table.partitions.among(partitions_to_rewrite)),
        superseded_df,
        key,
    )
    return MergePlan(
        table,
        merged_df,
        upserts_df,
        removed_df,
        affected_partitions,
        (affected_partitions - partitions_to_rewrite) & table.partitions.stored(),
        scratch,
    )


def _deduplicate_changes(
    table: Table,
    changes_df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    return table.with_generated(
        first_per_key(changes_df, key, order) if order else changes_df
    )


def _is_empty_in_catalog(table: Table) -> bool:
    """Return whether catalog metadata alone shows that the table is empty."""
    return not table.exists() or (
        table.spec.partition_by is not None and table.partitions.count() == 0
    )


def _plan_initial_load(table: Table, df: DataFrame) -> MergePlan:
    if table.exists():
        df = df.select(*table.read().columns)
    return MergePlan(table, df, arriving=df, leaving=df.limit(0))


def _resolve_matches(
    matched_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a ``_stands`` flag to each matched row, true if it takes precedence over the incoming change.

    Ties resolve in favor of the change, so retrying an interrupted merge also removes a stale row whose
    replacement was already written to another partition.
    """
    combined_df = matched_df.withColumn("_stored", lit(True)).unionByName(
        changes_df.select(*matched_df.columns, lit(False).alias("_stored"))
    )
    keep_existing = first("_stored").over(
        Window.partitionBy(*key).orderBy(*order, "_stored")
    )
    return combined_df.withColumn("_stands", keep_existing).filter("_stored")
