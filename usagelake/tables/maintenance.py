"""Compaction and clustering: rewrite a table's files for faster reads without changing its data."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod

from usagelake.operators.joins import null_safe_join
from usagelake.operators.layout import cluster_by_columns, cluster_by_z_order
from usagelake.operators.reports import create_report_df
from usagelake.storage import materialize
from usagelake.tables.listing import list_data_files
from usagelake.tables.partitions import PartitionValue
from usagelake.tables.retention import RETENTION, expire_files
from usagelake.tables.table import Table

TARGET_FILE_BYTES = 128 * 1024**2


def summarize_files(
    table: Table, partitions: Collection[PartitionValue] | None = None
) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``), per partition if the table is partitioned."""
    grouped_files = list_data_files(table, partitions).groupBy(
        *_partition_columns(table)
    )
    return grouped_files.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    among: Collection[PartitionValue] | None = None,
) -> DataFrame:
    """Compact partitions that have more files than their size requires, optionally only those in ``among``.

    Returns the pre-compaction ``summarize_files`` output, with the target file count in ``needed``.
    """
    target_file_count = ceil(col("bytes") / target_file_bytes)
    summary_df = materialize(
        summarize_files(table, among).withColumn("needed", target_file_count)
    )
    partition_column = table.spec.partition_by
    cluster_columns = table.spec.cluster_by
    labeled_summary_df = (
        summary_df.withColumn(partition_column, table.partitions.as_text())
        if partition_column
        else summary_df
    )
    fragmented = labeled_summary_df.filter("files > needed").collect()
    if fragmented and partition_column:
        partitions = [row[partition_column] for row in fragmented]
        table_df = table.read().filter(table.partitions.among(partitions))
        table.replace_partitions(
            _repartition_for_compaction(table_df, partition_column, fragmented),
            partitions,
            distribute=False,
        )
    elif fragmented:
        table_df = table.read()
        num_files = fragmented[0].needed
        table.overwrite(
            (
                cluster_by_columns(table_df, cluster_columns, num_files)
                if cluster_columns
                else table_df.repartition(num_files)
            ),
            distribute=False,
        )
    return summary_df


def tidy(table: Table, retention: timedelta = RETENTION) -> DataFrame:
    """Compact the partitions this run wrote since the last call, then run ``expire_files`` and return its inventory."""
    compact(table, among=frozenset(table.written_partitions))
    table.written_partitions.clear()
    return expire_files(table, retention)


def cluster(
    table: Table,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 16,
) -> int:
    """Rewrite the table in Z-order, so that a filter on any one of the columns skips most files."""
    total_bytes = summarize_files(table).agg(F.sum("bytes")).first()[0] or 0
    num_files = max(min_files, math.ceil(total_bytes / target_file_bytes))
    clustered_df = cluster_by_z_order(
        table.read(), columns, num_files, within=_partition_columns(table)
    )
    return table.overwrite(clustered_df, distribute=False)


def _repartition_for_compaction(
    df: DataFrame, partition_column: str, summaries: Sequence[Row]
) -> DataFrame:
    """Distribute each table partition's rows evenly across as many tasks as its target file count.

    Output files are numbered consecutively across partitions and assigned to tasks round-robin. With hash
    partitioning, collisions would merge some of them.
    """
    spark = df.sparkSession
    *file_offsets, total_files = accumulate(
        (row.needed for row in summaries), initial=0
    )
    file_ranges_df = create_report_df(
        spark,
        (
            (row[partition_column], offset, row.needed)
            for row, offset in zip(summaries, file_offsets)
        ),
        f"{df.select(partition_column).schema.toDDL()}, _first INT, _needed INT",
    )
    # Small partitions share tasks, since they would not benefit from a task each.
    num_full_files = sum(row.needed for row in summaries if row.needed > 1)
    num_tasks = min(total_files, num_full_files + spark.sparkContext.defaultParallelism)
    hashed_df = df.withColumn(
        "_place", F.hash("_metadata.file_path", "_metadata.row_index")
    )
    file_number = col("_first") + pmod("_place", "_needed")
    return (
        null_safe_join(hashed_df, file_ranges_df, [partition_column])
        .repartitionById(num_tasks, file_number)
        .select(*df.columns)
    )


def _partition_columns(table: Table) -> list[str]:
    return [table.spec.partition_by] if table.spec.partition_by else []
