"""The lakehouse: one schema per layer in the session catalog, stored under a common root directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from usagelake.functions.quoting import quote_name, quote_sql_string
from usagelake.storage import qualify_path, get_shared_dir
from usagelake.tables import bronze, gold, silver
from usagelake.tables.spec import TableSpec
from usagelake.tables.table import Table

LAYERS = {
    "bronze": "Data as it was delivered",
    "silver": "Cleaned and validated data",
    "gold": "Facts, dimensions and metrics for reporting",
    "sandbox": "Experiments",
}

STANDARD_TABLES = {
    f"{spec.layer}.{spec.name}": spec
    for layer in (bronze, silver, gold)
    for spec in vars(layer).values()
    if isinstance(spec, TableSpec)
}


@dataclass(frozen=True)
class Lakehouse:
    """Entry point for an environment's schemas, tables and storage paths.

    Attributes:
        root: Absolute path for tables, streaming checkpoints and models. Must be accessible to the whole cluster.
        prefix: Prepended to every schema name so that environments can share a catalog.
        owner: Team that tables are tagged with.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    owner: str = "data-engineering"

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, prefix: str = "") -> Lakehouse:
        """Return the lakehouse under ``base_dir``, which may be relative. Each prefix gets its own subdirectory."""
        return cls(spark, f"{qualify_path(spark, base_dir)}/{prefix}", prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Return a new, empty lakehouse in the session's checkpoint directory."""
        name = f"scratch_{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", prefix=f"{name}_")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def schema_folder(self, spec: TableSpec) -> str:
        """Return the directory that stores the inferred schema of a table's source files."""
        return self.path("inferred_schemas", spec.name)

    def create_schema(self, name: str) -> None:
        comment = quote_sql_string(LAYERS.get(name, ""))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(self.prefix + name)} "
            f"COMMENT {comment} LOCATION {quote_sql_string(self.path(name))}"
        )

    def create_layers(self) -> None:
        for layer in LAYERS:
            self.create_schema(layer)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def table_named(self, qualified_name: str) -> Table:
        """Resolve ``layer.name`` to a table, which need not exist yet.

        Standard tables use their declared spec. Other existing tables take their partitioning from the catalog.
        """
        if qualified_name in STANDARD_TABLES:
            return self.table(STANDARD_TABLES[qualified_name])
        layer, _, name = qualified_name.partition(".")
        if not layer or not name:
            raise ValueError(
                f"A table is named like silver.users, not {qualified_name!r}."
            )
        table = self.table(TableSpec(layer, name))
        return (
            self.table(replace(table.spec, partition_by=table.stored_partitioning()))
            if table.exists()
            else table
        )

    def tables(self) -> list[Table]:
        """List the tables in all layers, excluding temporary views."""
        catalog = self.spark.catalog
        return [
            self.table_named(f"{layer}.{catalog_table.name}")
            for layer in LAYERS
            if catalog.databaseExists(quote_name(self.prefix + layer))
            for catalog_table in catalog.listTables(quote_name(self.prefix + layer))
            if not catalog_table.isTemporary
        ]

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the same columns read back from storage."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read().selectExpr(*map(quote_name, df.columns))
