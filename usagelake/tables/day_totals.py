"""Daily aggregates of a large table, maintained in a summary table so that only changed partitions are rescanned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, expr, xxhash64

from usagelake.operators.joins import (
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from usagelake.storage import materialize
from usagelake.tables.listing import list_data_files
from usagelake.tables.spec import TableSpec
from usagelake.tables.table import Table


def get_partition_versions(table: Table) -> DataFrame:
    """Return a ``version`` hash per partition that changes whenever any job adds or replaces one of its files."""
    return (
        list_data_files(table)
        .groupBy(table.spec.partition_by)
        .agg(bit_xor(xxhash64("path")).alias("version"))
    )


def refresh_day_totals(table: Table, *measures: str) -> DataFrame:
    """Refresh and return ``<table>_days``, which holds each partition's ``version`` and the given SQL aggregates."""
    spec = table.spec
    date_column = table.spec.partition_by
    totals_table = table.lake.table(
        TableSpec(spec.layer, f"{spec.name}_days", f"Totals per day of {spec.name}")
    )
    versions_df = materialize(get_partition_versions(table))

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return null_safe_join(
            versions_df,
            df.groupBy(date_column).agg(*map(expr, measures)),
            [date_column],
        )

    totals_df = aggregate_by_day(table.read())
    if totals_table.exists() and totals_table.read().columns == totals_df.columns:
        changed_dates = table.partitions.values_in(
            null_safe_anti_join(
                versions_df, totals_table.read(), [date_column, "version"]
            )
        )
        unchanged_df = null_safe_semi_join(
            totals_table.read(), versions_df, [date_column, "version"]
        )
        totals_df = unchanged_df.union(
            aggregate_by_day(table.read().filter(table.partitions.among(changed_dates)))
        )
    return table.lake.publish(totals_table.spec, totals_df.hint("rebalance"))
