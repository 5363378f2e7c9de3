"""Parquet tables in the session catalog.

Spark's built-in overwrite deletes the old files before the new ones are committed, so an interrupted job
loses data. This module writes to a new directory and updates the catalog location once the write completes.
As a result, each partition is replaced atomically, a job can read the table it overwrites, and concurrent
readers keep their files. Superseded files remain until ``retention`` cleans them up.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    current_timestamp,
    expr,
    flatten,
    lit,
)
from pyspark.sql.types import StructType

from usagelake import storage
from usagelake.functions.dates import DAY, in_utc, periods_since_epoch, utc_date
from usagelake.functions.quoting import column_named, quote_name, quote_sql_string
from usagelake.operators.layout import cluster_by_columns
from usagelake.session import TIMESTAMP_PUSHDOWN_CONF, SMALL_PARTITIONS_CONF, unless_set
from usagelake.tables import constraints, statistics
from usagelake.tables.partitions import Partitions, PartitionValue
from usagelake.tables.spec import SLABS_PER_DAY, TableSpec

if TYPE_CHECKING:
    from usagelake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

# "written_by" tag value for a streaming sink that keeps its own file log. Only that stream may write to the table.
STREAM_WRITER = "stream"
# Tag that stores a table's high-water mark until the rows after it are appended or the table is rebuilt.
APPENDING_AFTER = "appending_after"

# Tags are stored as table properties with this prefix to avoid collisions with reserved names such as "owner".
_TAG_PREFIX = "tag."


class Table:
    """A lakehouse table, created on first write. Writes return the number of rows written."""

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        self.lake = lake
        self.spec = spec
        self.spark = lake.spark
        self._schema = spec.schema or spec.layer
        self.label = f"{self._schema}.{spec.name}"
        self.name = f"{quote_name(lake.prefix + self._schema)}.{quote_name(spec.name)}"
        self.folder = lake.path(self._schema, spec.name)
        self.own_folders: list[storage.ScratchPath] = []
        self.written_partitions: set[str | None] = set()

    @property
    def partitions(self) -> Partitions:
        if not self.spec.partition_by:
            raise ValueError(f"{self.label} is not partitioned.")
        return Partitions(self.spark, self.name, self.spec.partition_by)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog, completing any interrupted schema change."""
        if self.spark.catalog.tableExists(self.name):
            return True
        replacement_table = self._stand_in("next")
        if not self.spark.catalog.tableExists(replacement_table.name):
            return False
        self.spark.sql(f"ALTER TABLE {replacement_table.name} RENAME TO {self.name}")
        return True

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_unstamped(self) -> DataFrame:
        """Read the table without its write timestamp column, which varies between runs."""
        return self.read().drop(self.spec.stamp) if self.spec.stamp else self.read()

    def refresh(self) -> None:
        """Refresh cached metadata to pick up files added by another session or a stream."""
        self.spark.catalog.refreshTable(self.name)

    def location(self) -> str:
        """Return the table's catalog location, which is the most recently written directory."""
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        return {name: value for name, value, _ in details}["Location"]

    def stored_partitioning(self) -> str | None:
        """Return the partition column registered in the catalog, which may differ from the spec."""
        col_names = [
            row.col_name for row in self.spark.sql(f"DESCRIBE {self.name}").collect()
        ]
        return col_names[-1] if "# Partition Information" in col_names else None

    def greatest(self, column: str) -> Any:
        """Return a column's maximum, or ``None`` if the table is missing or the column has no non-null values.

        For the ``dated_by`` column of a date-partitioned table, only the latest partition is scanned.
        """
        if not self.exists():
            return None
        df = self.read()
        if column == self.spec.dated_by and not self.spec.slab_rows:
            df = df.filter(self.partitions.among([self.partitions.last_day()]))
        return in_utc(df.agg(F.max(column)).first()[0])

    def tags(self) -> dict[str, str]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {
            key.removeprefix(_TAG_PREFIX): value
            for key, value in properties
            if key.startswith(_TAG_PREFIX)
        }

    def set_tags(self, **tags: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_format_tag_properties(tags)})"
        )

    def remove_tag(self, name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ({quote_sql_string(_TAG_PREFIX + name)})"
        )

    def create(self, schema: StructType | None = None) -> None:
        """Create an empty table if it does not exist. ``schema`` is required if the spec declares no columns."""
        if not self.exists():
            directory = self._new_folder()
            directory.make_folder()
            self._define(self.spec.declared or schema, directory.location)

    def add_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that the table is missing. They are null for existing rows."""
        existing_columns = {name.lower() for name in self.read().columns}
        missing_columns = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if missing_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({missing_columns.toNullable().toDDL()})"
            )

    def with_generated(self, df: DataFrame) -> DataFrame:
        """Add any default, write timestamp and date-derived partition columns missing from ``df``."""
        spec = self.spec
        generated_columns = {
            name: expr(default) for name, default in spec.defaults.items()
        }
        if spec.stamp:
            generated_columns[spec.stamp] = current_timestamp()
        if spec.slab_rows:
            generated_columns[spec.partition_by] = (
                periods_since_epoch(spec.dated_by, DAY) * SLABS_PER_DAY
            )
        elif spec.dated_by:
            generated_columns[spec.partition_by] = utc_date(spec.dated_by)
        for name in [name for name in generated_columns if name not in df.columns]:
            df = df.withColumn(name, generated_columns[name])
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing: add generated columns, cast to the declared schema and enforce constraints."""
        df = self.with_generated(df)
        if self.spec.declared:
            df = _conform_to_schema(df, self.spec.declared)
        checks = {
            **constraints.not_null(self.spec.required_columns()),
            **self.spec.checks,
        }
        return constraints.enforce_constraints(df, checks, self.label)

    def append(self, df: DataFrame) -> int:
        df = self.conform(df)
        self.create(df.schema)
        existing_df = self.read()
        df = _conform_to_schema(df, existing_df.schema)
        rows_written = self._write(
            df, lambda writer: writer.insertInto(self.name), staying=existing_df
        )
        self.refresh()
        return rows_written

    def overwrite(self, df: DataFrame, *, distribute: bool = True) -> int:
        """Overwrite all rows. With ``distribute=False``, ``df`` is written without repartitioning."""
        df = self.conform(df)
        table_existed = self.exists()
        path, rows_written = self._write_folder(df, distribute)
        if not table_existed:
            self._define(self.spec.declared or df.schema, path)
        elif (
            dict(df.dtypes) == dict(self.read().dtypes)
            and self.stored_partitioning() == self.spec.partition_by
        ):
            self._point_at(path)
        else:
            self._redefine(self.spec.declared or df.schema, path)
        if table_existed:
            self.remove_tag(APPENDING_AFTER)
        if self.spec.statistics:
            statistics.analyze_table(
                self.spark, self.name, with_columns=self.spec.statistics == "columns"
            )
        return rows_written

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        *,
        distribute: bool = True,
    ) -> int:
        """Overwrite the given partitions with the matching rows of ``df``, leaving other partitions unchanged.

        A listed partition with no matching rows is emptied.
        """
        df = self.conform(
            self.with_generated(df).filter(self.partitions.among(partitions))
        )
        self.create(df.schema)
        if not partitions:
            return 0
        retained_df = self.read().filter(self.partitions.outside(partitions))
        path, rows_written = self._write_folder(
            _conform_to_schema(df, retained_df.schema), distribute, retained_df
        )
        self._point_at(path, partitions)
        return rows_written

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``. Only affected partitions are rewritten."""
        existing_df = self.read()
        partition_column = self.spec.partition_by
        retained_df = existing_df.filter(~condition.eqNullSafe(True))
        if partition_column:
            self.replace_partitions(
                retained_df, self.partitions.values_in(existing_df.filter(condition))
            )
        else:
            self.overwrite(retained_df)

    def truncate(self) -> None:
        """Delete all rows, keeping the table definition."""
        self.overwrite(self.read().limit(0))

    def _require_writable(self) -> None:
        if not self.exists():
            return
        tags = self.tags()
        # A table created by another tool may be managed, in which case dropping a partition would delete its files.
        if "layer" not in tags:
            raise RuntimeError(
                f"{self.label} was not created by this library, which therefore only reads it."
            )
        if tags.get("written_by") == STREAM_WRITER:
            raise RuntimeError(f"Only its stream may write to {self.label}.")

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Repartition for writing by clustering or rebalancing. Both split partitions too large for one task."""
        partition_columns = [self.spec.partition_by] if self.spec.partition_by else []
        if self.spec.cluster_by:
            # Finding range boundaries takes an extra pass, so materialize the input to avoid recomputing it.
            return cluster_by_columns(
                storage.materialize(df), self.spec.cluster_by, within=partition_columns
            )
        return df.hint("rebalance", *partition_columns) if partition_columns else df

    def _write(
        self,
        df: DataFrame,
        save: Callable[[DataFrameWriter], None],
        distribute: bool = True,
        staying: DataFrame | None = None,
    ) -> int:
        """Lay out and write ``df``, returning its row count. ``staying`` holds retained rows for uniqueness checks."""
        self._require_writable()
        spec, observation = self.spec, Observation()
        partition_array = (
            array(self.partitions.as_text())
            if spec.partition_by
            else lit(None).cast("array<string>")
        )
        metrics = count("*").alias("n"), flatten(collect_set(partition_array)).alias(
            "partitions"
        )
        with constraints.reported():
            constraints.require_unique(
                df if staying is None else staying.union(df), spec.unique, self.label
            )
            df = (self._distributed(df) if distribute else df).observe(
                observation, *metrics
            )
            if spec.cluster_by:
                df = df.sortWithinPartitions(
                    *filter(None, [spec.partition_by, *spec.cluster_by])
                )
            with unless_set(
                df.sparkSession,
                TIMESTAMP_PUSHDOWN_CONF
                | (SMALL_PARTITIONS_CONF if spec.partition_by else {}),
            ):
                save(df.write)
        rows_written, partitions = observation.get.values()
        self.written_partitions.update(partitions)
        log.info("Wrote %d rows to %s", rows_written, self.label)
        return rows_written

    def _new_folder(self) -> storage.ScratchPath:
        self.own_folders.append(storage.ScratchPath(self.spark, self.folder))
        return self.own_folders[-1]

    def _write_folder(
        self, df: DataFrame, distribute: bool, staying: DataFrame | None = None
    ) -> tuple[str, int]:
        path = self._new_folder().location
        partition_column = self.spec.partition_by
        rows_written = self._write(
            df,
            lambda writer: writer.parquet(path, partitionBy=partition_column),
            distribute,
            staying,
        )
        return path, rows_written

    def _define(self, schema: StructType, path: str) -> None:
        """Register the table. A partitioned table is staged and renamed so it is never visible without partitions."""
        if not self.spec.partition_by:
            self._create_over(schema, path)
            return
        staging_table = self._stand_in("draft")
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table.name}")
        staging_table._create_over(schema, path)
        staging_table.partitions.switch_to(path)
        self.spark.sql(f"ALTER TABLE {staging_table.name} RENAME TO {self.name}")

    def _create_over(self, schema: StructType, path: str) -> None:
        spec = self.spec
        tags = {"layer": spec.layer, "owner": self.lake.owner, "domain": spec.domain}
        comment = f"{spec.comment} ({', '.join(f'{name}: {value}' for name, value in tags.items())})"
        tags |= {"pii": str(spec.pii).lower(), **spec.tags}
        partition_clause = (
            f"PARTITIONED BY ({quote_name(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        self.lake.create_schema(self._schema)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {quote_sql_string(path)} COMMENT {quote_sql_string(comment.strip())} "
            f"TBLPROPERTIES ({_format_tag_properties(tags)})"
        )

    def _stand_in(self, suffix: str) -> Table:
        return Table(self.lake, replace(self.spec, name=f"{self.spec.name}__{suffix}"))

    def _redefine(self, schema: StructType, path: str) -> None:
        """Recreate the table with a new schema or partitioning. It is external, so dropping it deletes no files."""
        replacement_table = self._stand_in("next")
        self.spark.sql(f"DROP TABLE IF EXISTS {replacement_table.name}")
        replacement_table._define(schema, path)
        replacement_table.set_tags(**self.tags())
        self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(f"ALTER TABLE {replacement_table.name} RENAME TO {self.name}")

    def _point_at(
        self, path: str, partitions: Collection[PartitionValue] | None = None
    ) -> None:
        """Point the table, or only the given ``partitions``, to the data at ``path``."""
        # Update a partitioned table's location too, or appending to an emptied partition would expose its stale files.
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(path)}")
        if self.spec.partition_by:
            self.partitions.switch_to(path, partitions)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Raise ``ValueError`` on missing or extra columns."""
    if set(df.columns) != set(schema.names):
        raise ValueError(
            f"Columns {sorted(set(df.columns) ^ set(schema.names))} are on one side only."
        )
    source_schema = df.schema.toNullable()
    casts = {
        field.name: column_named(field.name).cast(field.dataType)
        for field in schema.toNullable()
        if field.dataType != source_schema[field.name].dataType
    }
    return df.withColumns(casts).selectExpr(*map(quote_name, schema.names))


def _format_tag_properties(tags: dict[str, str]) -> str:
    return ", ".join(
        f"{quote_sql_string(_TAG_PREFIX + name)} = {quote_sql_string(value)}"
        for name, value in tags.items()
    )
