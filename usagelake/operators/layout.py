"""Repartition and cluster rows so that the output files support data skipping."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from usagelake.functions.quoting import column_named
from usagelake.operators.reports import create_report_df

# Sample size for estimating quantile boundaries: values per range, and the minimum total.
_SAMPLES_PER_RANGE = 16
_MIN_SAMPLES = 16_384
_POSITION_BITS = 62


def row_hash(df: DataFrame) -> Column:
    """Hash each row into a deterministic salt, so that task retries send it to the same partition."""
    hashable_cols = (
        column_named(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    )
    return xxhash64(*hashable_cols)


def range_partition(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``columns``, salting with a row hash to spread hot values across partitions."""
    sort_cols = [*columns, row_hash(df)]
    return (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else df.repartitionByRange(*sort_cols)
    )


def cluster_by_columns(
    df: DataFrame,
    columns: Sequence[str],
    num_partitions: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Cluster rows using range partitioning for a single column, or Z-ordering for multiple columns."""
    return (
        cluster_by_z_order(df, columns, num_partitions, within)
        if len(columns) > 1
        else range_partition(df, [*within, *columns], num_partitions)
    )


def cluster_by_z_order(
    df: DataFrame,
    columns: Sequence[str],
    num_partitions: int | None,
    within: Sequence[str] = (),
    bits: int = 10,
) -> DataFrame:
    """Sort the rows along a Z-order curve, so that each partition covers a narrow range of every column.

    Each column is split into ``2**bits`` ranges at sampled quantiles, which works for any orderable type and any
    distribution. Interleaving the bits of the range indexes gives a row's Z-value. Rows are Z-ordered
    separately for each value of the ``within`` columns.
    """
    bits = min(bits, _POSITION_BITS // len(columns))
    rank_cols = {name: f"_rank_{index}" for index, name in enumerate(columns)}
    ranked_df = _with_quantile_ranks(df, rank_cols, bits)
    interleaved_bits = (
        f"shiftleft(bigint(getbit({rank_col}, {bit})), {bit * len(rank_cols) + index})"
        for index, rank_col in enumerate(reversed(rank_cols.values()))
        for bit in range(bits)
    )
    ranked_df = ranked_df.withColumn("_z", expr(" + ".join(interleaved_bits))).drop(
        *rank_cols.values()
    )
    return (
        range_partition(ranked_df, [*within, "_z"], num_partitions)
        .sortWithinPartitions(*within, "_z")
        .drop("_z")
    )


def partition_by_grid(
    df: DataFrame, columns: Sequence[str], rows_per_partition: int, min_ranges: int
) -> DataFrame:
    """Repartition on a grid of per-column quantile ranges, so that each partition holds rows from a single tile.

    A Z-order curve segment can span a column's entire range, which hurts data skipping when there are few files.
    A tile cannot: an equality filter reads about one range, regardless of skew or correlation. The number of ranges
    doubles as the data grows, hot values are spread across ranges, and tiles larger than ``rows_per_partition`` are
    split across partitions. The input is scanned several times.
    """
    estimated_partitions = max(df.count() / rows_per_partition, 1)
    bits = max(
        math.ceil(math.log2(min_ranges)),
        int(math.log2(estimated_partitions) / len(columns)),
    )
    rank_cols = {f"_key_{index}": f"_rank_{index}" for index in range(len(columns))}
    salted_keys = {
        key: struct(
            _sort_value(df, name).alias("value"),
            xxhash64(row_hash(df), lit(key)).alias("tie"),
        )
        for key, name in zip(rank_cols, columns)
    }
    tile_id = sum(
        shiftleft(rank_col, bits * index)
        for index, rank_col in enumerate(rank_cols.values())
    )
    tiled_df = _with_quantile_ranks(
        df.withColumns(salted_keys), rank_cols, bits
    ).withColumn("_tile", tile_id)

    partitions_per_tile = {
        tile_id: math.ceil(row_count / rows_per_partition)
        for tile_id, row_count in tiled_df.groupBy("_tile").count().collect()
    }
    *offsets, num_partitions = accumulate(partitions_per_tile.values(), initial=0)
    allocation_df = create_report_df(
        df.sparkSession,
        zip(partitions_per_tile, offsets, partitions_per_tile.values()),
        "_tile INT, _first INT, _needed INT",
    )
    partition_id = col("_first") + pmod(row_hash(df), "_needed").cast("int")
    # Safe to broadcast: allocation_df has at most one row per output partition.
    partitioned_df = tiled_df.join(
        broadcast(allocation_df), "_tile", "left"
    ).repartitionById(max(num_partitions, 1), partition_id)
    return partitioned_df.select(*map(column_named, df.columns))


def _sort_value(df: DataFrame, name: str) -> Column:
    """Return the column, converting dates and timestamps to integers so boundaries round-trip through JSON exactly."""
    to_numeric = {"date": unix_date, "timestamp": unix_micros}.get(
        dict(df.dtypes)[name]
    )
    return to_numeric(column_named(name)) if to_numeric else column_named(name)


def _with_quantile_ranks(
    df: DataFrame, rank_cols: Mapping[str, str], bits: int
) -> DataFrame:
    """Add each value's index among ``2**bits`` quantile ranges. ``rank_cols`` maps input to output column names."""
    boundaries = _compute_quantile_boundaries(df, list(rank_cols), 2**bits)
    ranked_df = df.withColumns({rank_col: lit(0) for rank_col in rank_cols.values()})
    for bit in reversed(range(bits)):
        updated_ranks = {}
        for name, rank_col in rank_cols.items():
            midpoint = col(rank_col) + 2**bit
            updated_ranks[rank_col] = when(
                col(name) >= get(boundaries[name], midpoint), midpoint
            ).otherwise(col(rank_col))
        ranked_df = ranked_df.withColumns(updated_ranks)
    return ranked_df


def _compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], num_ranges: int
) -> dict[str, Column]:
    """Return a constant array per column with the lower bounds of ``num_ranges`` equal-frequency ranges."""
    fraction = min(
        1.0, max(num_ranges * _SAMPLES_PER_RANGE, _MIN_SAMPLES) / max(df.count(), 1)
    )
    sample_df = df.select(*columns).sample(fraction, seed=0)
    sorted_df = sample_df.agg(
        *(sort_array(collect_list(name)).alias(name) for name in columns)
    )

    def select_quantiles(array_col: str) -> Column:
        indexes = sequence(lit(0), lit(num_ranges - 1))
        return transform(
            indexes,
            lambda index: get(
                array_col, (index * size(array_col) / num_ranges).cast("int")
            ),
        )

    boundaries_row = sorted_df.select(
        *(to_json(select_quantiles(name)) for name in columns)
    ).first()
    return {
        name: from_json(lit(json_str), sorted_df.schema[name].dataType)
        for name, json_str in zip(columns, boundaries_row)
    }
