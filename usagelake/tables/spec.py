"""The declaration of a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal

from pyspark.sql.types import StructType

# A slab's number is its day's number since 1970 times this, plus its place among the slabs of that day.
SLABS_PER_DAY = 1_000_000


@dataclass(frozen=True)
class TableSpec:
    """Everything about a table except its rows.

    Attributes:
        layer: bronze, silver, gold or sandbox.
        columns: column definitions as SQL text, in which ``NOT NULL`` is enforced on every write. Without
            them the table takes the columns of the rows written to it.
        partition_by: a date, whole number or text column.
        dated_by: a timestamp column whose UTC date fills the partition column, unless the rows bring it.
        slab_rows: with this, a dated table's partitions are numbered slabs of about so many rows of one day. A merge
            then rewrites a slab and not a day, however busy the day was.
        cluster_by: columns by which rows are arranged, so that a filter on any one of them skips most files.
        checks: named SQL conditions that no row may break. A null passes.
        unique: columns in which no value may occur twice.
        stamp: a column that records when a row was written, unless the row brings its own value.
        defaults: SQL for the columns that rows may leave out.
        statistics: what to compute for the optimizer whenever the table is rebuilt.
        schema: the catalog schema, if it is not the layer's own.
    """

    layer: str
    name: str
    comment: str = ""
    columns: str | None = None
    partition_by: str | None = None
    dated_by: str | None = None
    slab_rows: int | None = None
    cluster_by: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    stamp: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    statistics: Literal["table", "columns"] | None = None
    domain: str = "analytics"
    pii: bool = False
    tags: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    @cached_property
    def declared(self) -> StructType | None:
        """The declared columns. Reading them needs an active session."""
        return StructType.fromDDL(self.columns) if self.columns else None

    def required_columns(self) -> list[str]:
        return [column.name for column in self.declared or () if not column.nullable]
