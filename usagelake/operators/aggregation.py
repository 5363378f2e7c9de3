"""Aggregations that are cheaper to compute in separate passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake.operators.joins import union_all


def aggregate_separately(
    df: DataFrame, key: Sequence[str], *measure_groups: Sequence[Column]
) -> DataFrame:
    """Compute each list of aliased aggregates separately and merge the results into one row per key.

    Combined with a distinct count, a percentile makes Spark keep a buffer for every distinct value in a group. The
    results are unioned because a null-safe join would shuffle each of them again.
    """
    unioned = union_all(df.groupBy(*key).agg(*measures) for measures in measure_groups)
    return unioned.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in unioned.drop(*key).columns)
    )
