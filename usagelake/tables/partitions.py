"""Read and update a table's partition metadata in the catalog.

Partition values are returned as Spark-formatted strings, or ``None``, because Python cannot represent every date
that Spark can. They may be passed as strings, dates or integers.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, lit, nullif, regexp_extract, replace, url_decode

from usagelake import storage
from usagelake.concurrency import parallel_map
from usagelake.functions.quoting import column_named, quote_name, quote_sql_string

PartitionValue = date | int | str | None

# Spark's placeholder for a null value in a partition name.
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitions:
    """Partition operations for the catalog table ``table``, which is partitioned by ``column``."""

    spark: SparkSession
    table: str
    column: str

    def stored(self) -> frozenset[str | None]:
        return frozenset(
            _parse_partition_value(name)
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        )

    def count(self) -> int:
        return len(self.stored())

    def last_day(self) -> str | None:
        """Return the latest partition value of a date-partitioned table."""
        return max(
            self.stored() - {None},
            key=lambda day: [*map(int, day.rsplit("-", 2))],
            default=None,
        )

    def as_text(self) -> Column:
        return column_named(self.column).cast("string")

    def values_in(self, df: DataFrame) -> frozenset[str | None]:
        """Return the distinct partition values in ``df``."""
        return frozenset(
            value for (value,) in df.select(self.as_text()).distinct().collect()
        )

    def among(self, values: Collection[PartitionValue]) -> Column:
        """Build a partition-pruning predicate that matches the given values."""
        literals = ", ".join(
            quote_sql_string(str(value)) for value in values if value is not None
        )
        column = quote_name(self.column)
        predicates = [f"{column} IN ({literals})"] if literals else []
        if None in values:
            predicates.append(f"{column} IS NULL")
        return expr(" OR ".join(predicates) or "false")

    def outside(self, values: Collection[PartitionValue]) -> Column:
        return ~self.among(values).eqNullSafe(True)

    def switch_to(
        self,
        directory: str,
        replaced_partitions: Collection[PartitionValue] | None = None,
    ) -> None:
        """Point the catalog at the partitions under ``directory`` and drop the rest.

        If ``replaced_partitions`` is given, only those partitions can be dropped.
        """
        locations = {
            _parse_partition_value(name): f"{directory}/{name}"
            for name in storage.list_names(self.spark, directory)
        }
        existing = self.stored()
        if to_add := locations.keys() - existing:
            self._alter(
                "ADD",
                *(
                    f"{self._clause(value)} LOCATION {quote_sql_string(locations[value])}"
                    for value in to_add
                ),
            )
        location_updates = (
            f"{self._clause(value)} SET LOCATION {quote_sql_string(locations[value])}"
            for value in existing & set(locations)
        )
        parallel_map(self.spark, self._alter, location_updates)
        outdated = (
            existing
            if replaced_partitions is None
            else existing & set(map(_format_partition_value, replaced_partitions))
        )
        if to_drop := outdated - locations.keys():
            self._alter("DROP", ", ".join(map(self._clause, to_drop)))

    def _alter(self, *clauses: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} {' '.join(clauses)}")

    def _clause(self, value: str | None) -> str:
        return f"PARTITION ({quote_name(self.column)} = {'null' if value is None else quote_sql_string(value)})"


def partition_value_from_path(path: Column) -> Column:
    """Extract the partition value from a data file path as a string."""
    escaped = regexp_extract(path, "=([^/]*)/[^/]*$", 1)
    return nullif(
        url_decode(replace(escaped, lit("+"), lit("%2B"))), lit(_HIVE_NULL_PARTITION)
    )


def _format_partition_value(value: PartitionValue) -> str | None:
    return None if value is None else str(value)


def _parse_partition_value(name: str) -> str | None:
    value = unquote(name.partition("=")[2])
    return None if value == _HIVE_NULL_PARTITION else value
