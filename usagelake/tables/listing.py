"""List a table's data files without reading their contents."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from usagelake.operators.reports import create_report_df
from usagelake.tables.partitions import PartitionValue, partition_value_from_path
from usagelake.tables.table import Table


def list_data_files(
    table: Table, partitions: Collection[PartitionValue] | None = None
) -> DataFrame:
    """Return the partition value, ``path`` and ``length`` of each active data file, without opening it.

    If ``partitions`` is given, only those partitions are listed.
    """
    table_df, partition_column = table.read(), table.spec.partition_by
    if partition_column and partitions is not None:
        table_df = table_df.filter(table.partitions.among(partitions))
    if directories := sorted(
        {unquote(file).rpartition("/")[0] for file in table_df.inputFiles()}
    ):
        files_df = table.spark.read.load(
            directories, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")
    else:
        files_df = create_report_df(table.spark, [], "path STRING, length BIGINT")
    if not partition_column:
        return files_df
    return files_df.select(
        partition_value_from_path(col("path"))
        .cast(table_df.schema[partition_column].dataType)
        .alias(partition_column),
        "*",
    )
