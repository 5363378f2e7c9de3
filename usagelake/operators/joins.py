"""Join helpers for skewed or nullable join keys.

None of them forces a broadcast. Spark broadcasts a side whose estimated size is under the session's
auto-broadcast threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from usagelake.functions.quoting import quote_name


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def skew_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames where ``left_df`` may be heavily skewed on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. An adjacent aggregation on the same key breaks
    one of these conditions. Adding the key's hash to the join keys gives the join its own partitioning, so both
    always hold.
    """
    for name in key:
        if left_df.schema[name].dataType != right_df.schema[name].dataType:
            raise TypeError(
                f"Join column {name} must have the same type on both sides."
            )
    key_hash = xxhash64(*key)
    joined_df = left_df.withColumn("_hash", key_hash).join(
        right_df.withColumn("_hash", key_hash), ["_hash", *key], how
    )
    return joined_df.drop("_hash")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping the key columns from ``left_df``."""
    right_aliases = {name: f"_other_{name}" for name in key}
    join_condition = expr(
        " AND ".join(
            f"{quote_name(name)} <=> {quote_name(right_aliases[name])}" for name in key
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with a matching key in ``right_df``, using null-safe equality."""
    return null_safe_join(left_df, right_df.select(*key), key, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df``, using null-safe equality."""
    return null_safe_join(left_df, right_df.select(*key), key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
