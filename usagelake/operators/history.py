"""Build SCD Type 2 history from entity snapshots and run point-in-time lookups against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from usagelake.operators.joins import union_all
from usagelake.operators.layout import row_hash
from usagelake.operators.numbering import sort_into_blocks


def build_version_history(
    snapshots_df: DataFrame, key: str, time: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history with one row per period in which a key's tracked columns are unchanged.

    ``snapshots_df`` must have one row per key and time, both non-null. The result contains the key, a 1-based
    ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` and ``is_current``.

    A key with a long history spans several sorted blocks. Changes are detected within each block, and only one
    summary row per key and block is shuffled by key to resolve changes at block boundaries.
    """
    states_df = snapshots_df.select(
        key, col(time).alias("valid_from"), struct(*tracked_cols).alias("_state")
    )
    block_window = Window.partitionBy(key, "_block").orderBy("valid_from")
    previous_state = lag("_state").over(block_window)
    # Null for a key's first row in a block, since any previous row is in another block.
    has_changed = when(
        previous_state.isNotNull(), ~previous_state.eqNullSafe(col("_state"))
    )
    flagged_df = sort_into_blocks(states_df, [key, "valid_from"]).withColumn(
        "_changed", has_changed
    )

    versions_df = flagged_df.join(
        _get_block_boundaries(flagged_df, key), [key, "_block"]
    ).filter("coalesce(_changed, _opens)")
    return versions_df.select(
        key,
        (col("_versions_before") + row_number().over(block_window))
        .cast("int")
        .alias("version_no"),
        "_state.*",
        "valid_from",
        coalesce(lead("valid_from").over(block_window), "_next_version").alias(
            "valid_to"
        ),
    ).withColumn("is_current", isnull("valid_to"))


def as_of_join(df: DataFrame, versions_df: DataFrame, key: str, time: str) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` at or before the row's time.

    Version columns are null when there is no match. An equi-join would pair every row of a hot key with all of
    its versions, so both inputs are instead unioned and sorted, and the versions are forward-filled.
    """
    version_struct = struct(*versions_df.drop(key, "valid_from").columns).alias(
        "_version"
    )
    changes_df = versions_df.dropna(subset=[key, "valid_from"]).select(
        key, col("valid_from").alias(time), version_struct
    )
    # Versions have a null hash, so they sort first on ties. The hash also spreads rows with equal times across blocks.
    sort_cols = [time, "_hash"]
    blocks_df = sort_into_blocks(
        union_all([df.withColumn("_hash", row_hash(df)), changes_df]), [key, *sort_cols]
    )

    last_versions_df = blocks_df.groupBy(key, "_block").agg(
        max_by("_version", when(isnotnull("_version"), col(time))).alias("_version")
    )
    earlier_blocks_window = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_versions_df = last_versions_df.withColumn(
        "_version", last("_version", ignorenulls=True).over(earlier_blocks_window)
    )

    fill_window = (
        Window.partitionBy(key, "_block")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded_df = union_all([blocks_df, seed_versions_df.dropna(subset=["_version"])])
    filled_df = seeded_df.withColumn(
        "_version", last("_version", ignorenulls=True).over(fill_window)
    )
    return filled_df.dropna(subset=["_hash"]).select(*df.columns, "_version.*")


def _get_block_boundaries(flagged_df: DataFrame, key: str) -> DataFrame:
    """Return, per key and block, whether it starts a new version, the prior version count and the next version's start."""
    summaries_df = flagged_df.groupBy(key, "_block").agg(
        F.min("valid_from").alias("first_time"),
        min_by("_state", "valid_from").alias("first_state"),
        max_by("_state", "valid_from").alias("last_state"),
        count_if("_changed").alias("changes"),
        F.min(when(col("_changed"), col("valid_from"))).alias("first_change"),
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    later_blocks_window = (
        Window.partitionBy(key)
        .orderBy(desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_version = (
        ~lag("last_state").over(key_window).eqNullSafe(col("first_state"))
    )
    version_count = col("changes") + col("_opens").cast("int")
    first_version_start = when(col("_opens"), col("first_time")).otherwise(
        col("first_change")
    )
    return summaries_df.withColumn("_opens", starts_new_version).select(
        key,
        "_block",
        "_opens",
        (F.sum(version_count).over(key_window) - version_count).alias(
            "_versions_before"
        ),
        F.min(first_version_start).over(later_blocks_window).alias("_next_version"),
    )
