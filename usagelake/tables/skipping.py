"""Multi-column range clustering for data skipping, and metrics for its effectiveness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from usagelake.functions.quoting import column_named
from usagelake.functions.usage import sum_or_zero
from usagelake.operators.layout import partition_by_grid
from usagelake.operators.numbering import with_row_number
from usagelake.storage import written_down
from usagelake.tables.table import Table

FILE_ROWS = 2_000_000
MIN_SLICES = 4


def overwrite_range_clustered(
    table: Table,
    df: DataFrame,
    columns: Sequence[str],
    file_rows: int = FILE_ROWS,
    min_slices: int = MIN_SLICES,
) -> int:
    """Overwrite a table with files of up to about ``file_rows`` rows, each covering one range per clustering column.

    Table partitioning is preserved, so each partition gets one file for every grid cell it overlaps.
    """
    if min(file_rows, min_slices) < 1:
        raise ValueError(
            "The rows of a file and the number of slices must be positive."
        )
    with written_down(df) as materialized_df:
        return table.overwrite(
            partition_by_grid(materialized_df, columns, file_rows, min_slices),
            distribute=False,
        )


def measure_data_skipping(table: Table, column: str) -> DataFrame:
    """Return one row with a column's exact counts, the table's ``file_count``, and the column's ``scan_share``.

    ``scan_share`` is the fraction of all rows in the files an equality filter must scan, averaged over the distinct
    values, or null if there are none. Values are ranked so that the ranks of a file's min and max give the number of
    distinct values its range covers.
    """
    table_df = table.read()
    values_df = table_df.select(
        column_named(column).alias("value"), "_metadata.file_path"
    )
    ranks_df = with_row_number(
        values_df.select("value").dropna().distinct(), ["value"], "place"
    )
    files_df = values_df.groupBy("file_path").agg(
        count("*").alias("rows"),
        count_if(isnull("value")).alias("nulls"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    for bound, rank in (("least", "first"), ("greatest", "last")):
        files_df = files_df.join(
            ranks_df.select(col("value").alias(bound), col("place").alias(rank)),
            bound,
            "left",
        )
    values_in_range = (col("last") - col("first") + 1).cast("double")
    return files_df.agg(
        lit(column).alias("column_name"),
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero("nulls").alias("null_count"),
        zeroifnull(F.max("last")).alias("distinct_count"),
        lit(len(table_df.inputFiles())).alias("file_count"),
        (F.sum(values_in_range * col("rows")) / F.sum("rows") / F.max("last")).alias(
            "scan_share"
        ),
    )
