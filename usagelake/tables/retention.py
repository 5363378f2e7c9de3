"""Expire data files replaced by overwrites, merges and compactions."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    isnull,
    lit,
    substring_index,
    when,
)

from usagelake.storage import materialize
from usagelake.tables.listing import list_data_files
from usagelake.tables.spec import TableSpec
from usagelake.tables.table import Table

log = logging.getLogger(__name__)

RETENTION = timedelta(hours=168)


def expire_files(
    table: Table, retention: timedelta = RETENTION, now: datetime | None = None
) -> DataFrame:
    """Update a table's file inventory and expire files replaced more than ``retention`` ago.

    Call this after every write. A file's retention period starts at the first call that finds it unreferenced,
    so it never expires early.

    A directory that this run wrote through ``table`` is deleted once all its files have expired. Expired files
    from other runs are only reported: the library deletes only what it created, and leaves other cleanup to the
    storage owner.

    Returns the inventory, which is also saved alongside the table: one row per ``file`` (relative to the table
    directory), with ``file_bytes``, ``replaced_at`` and a ``status`` of in_use, retained, expired or removed.
    """
    now = now or datetime.now(UTC)
    spec = table.spec
    inventory_spec = TableSpec(
        spec.layer,
        f"{spec.name}_files",
        f"Data files of {spec.name}",
        schema=spec.schema,
    )
    files_df = materialize(
        _with_replaced_at(table, table.lake.table(inventory_spec), now)
    )
    is_expired = (col("replaced_at") < now - retention).eqNullSafe(True)
    dir_name = substring_index("file", "/", 1)

    owned_dirs = {path.name: path for path in table.own_folders}
    dir_expiry_df = (
        files_df.filter(dir_name.isin(list(owned_dirs)))
        .groupBy(dir_name)
        .agg(every(is_expired))
    )
    expired_dirs = [
        name for name, all_expired in dir_expiry_df.collect() if all_expired
    ]
    for name in expired_dirs:
        owned_dirs[name].remove()
        table.own_folders.remove(owned_dirs[name])
    log.info("Removed %d expired folders of %s", len(expired_dirs), table.label)

    status = when(isnull("replaced_at"), "in_use").when(
        dir_name.isin(expired_dirs), "removed"
    )
    status = status.when(is_expired, "expired").otherwise("retained")
    return table.lake.publish(inventory_spec, files_df.withColumn("status", status))


def _with_replaced_at(table: Table, inventory: Table, now: datetime) -> DataFrame:
    table.refresh()
    relative_path = substring_index("path", f"/{table.spec.name}/", -1).alias("file")
    listing_df = table.spark.read.load(
        table.folder, "binaryFile", recursiveFileLookup=True
    )
    active_files_df = list_data_files(table).select(
        relative_path, lit(True).alias("in_use")
    )
    files_df = listing_df.select(relative_path, col("length").alias("file_bytes")).join(
        active_files_df, "file", "left"
    )

    unreferenced_since = lit(now)
    if inventory.exists():
        files_df = files_df.join(
            inventory.read().select("file", "replaced_at"), "file", "left"
        )
        unreferenced_since = coalesce("replaced_at", unreferenced_since)
    # New partitions are appended to the table's current directory, so treat the whole directory as in use.
    is_in_current_dir = col("file").startswith(table.location().rpartition("/")[2])
    replaced_at = when(isnull("in_use") & ~is_in_current_dir, unreferenced_since)
    return files_df.select("file", "file_bytes", replaced_at.alias("replaced_at"))
