"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from usagelake.storage import materialize


def sort_into_blocks(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort the rows globally into blocks (range partitions) of similar size.

    ``_block`` increases with the sort order, and ``_position`` is consecutive within a block. Partition
    boundaries are sampled, so the result is materialized to keep them consistent for all consumers.
    """
    position_cols = {
        "_block": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*sort_cols).withColumns(position_cols))


def with_row_number(
    df: DataFrame, sort_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers beginning at ``start``, with nulls sorted first.

    Numbering is deterministic if there are no ties on ``sort_cols``. Only one summary row per block is collected
    to the driver, so their number is bounded by the session's shuffle partition count.
    """
    blocks_df = sort_into_blocks(df, sort_cols)
    block_stats = (
        blocks_df.groupBy("_block").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (1 + max((block for block, _, _ in block_stats), default=0))
    for block, first_position, row_count in sorted(block_stats):
        offsets[block] = start - first_position
        start += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_block]")
    return blocks_df.select((col("_position") + offset).alias(output_col), *df.columns)
