"""Build dimension tables with surrogate keys, and fact tables that reference them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from usagelake.operators.joins import skew_join
from usagelake.operators.numbering import with_row_number

# Surrogate key for facts whose natural key is null or missing from the dimension.
UNKNOWN_KEY = -1


@dataclass(frozen=True)
class DimensionLookup:
    """A surrogate key lookup: a dimension with one row per member, and a mapping of fact to dimension join columns."""

    dimension: DataFrame
    on: Mapping[str, str]

    def members(self, *attributes: str) -> DataFrame:
        """Select the dimension's natural key, aliased to the fact column names, and the requested attributes."""
        natural_key = (
            col(dim_col).alias(fact_col) for fact_col, dim_col in self.on.items()
        )
        return self.dimension.select(*natural_key, *attributes)


def dimension(
    source_df: DataFrame,
    name: str,
    key_cols: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build a dimension from the distinct keys and attributes, numbered from 1 in sort order as ``<name>_key``."""
    columns = [*key_cols, *attributes]
    return with_row_number(
        source_df.select(*columns).distinct(), columns, f"{name}_key"
    )


def with_surrogate_keys(
    source_df: DataFrame, key_specs: Mapping[str, DimensionLookup | Column]
) -> DataFrame:
    """Add each surrogate key from a dimension lookup or a column expression.

    No rows are added or removed. Null or unmatched keys are set to ``UNKNOWN_KEY``.
    """
    for name, spec in key_specs.items():
        if isinstance(spec, DimensionLookup):
            source_df = skew_join(source_df, spec.members(name), list(spec.on))
        else:
            source_df = source_df.withColumn(name, spec)
    return source_df.fillna(UNKNOWN_KEY, subset=list(key_specs))


def build_fact_rows(
    source_df: DataFrame, key_specs: Mapping[str, DimensionLookup | Column | str]
) -> DataFrame:
    """Replace natural key columns with surrogate keys.

    Keys are resolved as in ``with_surrogate_keys``, and the lookup join columns are dropped. A string spec names
    a source column that already holds the key and is only renamed.
    """
    renames = {spec: name for name, spec in key_specs.items() if isinstance(spec, str)}
    derived_specs = {
        name: spec for name, spec in key_specs.items() if not isinstance(spec, str)
    }
    join_cols = (
        column
        for spec in derived_specs.values()
        if isinstance(spec, DimensionLookup)
        for column in spec.on
    )
    return (
        with_surrogate_keys(source_df, derived_specs)
        .withColumnsRenamed(renames)
        .drop(*join_cols)
    )


def find_missing_members(
    source_df: DataFrame, lookup: DimensionLookup, *measures: Column
) -> DataFrame:
    """Aggregate the measures for each source key that has no match in the dimension."""
    aggregated_df = source_df.groupBy(*lookup.on).agg(*measures)
    return aggregated_df.join(lookup.members(), list(lookup.on), "left_anti")


def dangling_keys(facts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return surrogate keys referenced by facts but missing from the dimension, with a ``facts`` count for each."""
    known_facts_df = facts.filter(col(key) != UNKNOWN_KEY)
    return find_missing_members(
        known_facts_df, DimensionLookup(members, {key: key}), count("*").alias("facts")
    )
