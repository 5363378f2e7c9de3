"""Upstream tables that jobs depend on.

Tables that exist in the lakehouse are read directly, so staging runs only once and facts use the persisted
dimensions' surrogate keys. Missing tables are computed from the inputs without being published, so every job can
also run standalone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from usagelake.concurrency import run_concurrently
from usagelake.models import dimensions, events, facts, users
from usagelake.sources.inputs import read_input
from usagelake.storage import materialize
from usagelake.tables import gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.spec import TableSpec

log = logging.getLogger(__name__)


def read_or_compute(
    lake: Lakehouse, spec: TableSpec, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table if it exists; otherwise return the result of ``compute``."""
    table = lake.table(spec)
    if not table.exists():
        return compute()
    log.info("Reading %s as stored", table.label)
    return table.read_unstamped()


def get_staged_events(
    lake: Lakehouse, data_dir: str, reused: bool = False
) -> DataFrame:
    """Return the most recently ingested record for each event, if it is valid.

    Set ``reused`` to materialize a computed result so that multiple actions do not repeat the staging.
    """

    def stage_events() -> DataFrame:
        staged_df = events.staged(read_input(lake.spark, data_dir, "raw_events"))
        return materialize(staged_df) if reused else staged_df

    return read_or_compute(lake, silver.STAGED_EVENTS, stage_events).select(
        *events.STAGED_COLUMNS
    )


def metered_events(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return staged events with input and output token counts.

    Read the metered table unless its ingestion high-water mark is missing or behind the staged table's.
    """
    metered_table = lake.table(silver.METERED_EVENTS)
    staged_table = lake.table(silver.STAGED_EVENTS)
    high_water_mark = metered_table.greatest("_ingest_timestamp")
    if high_water_mark and high_water_mark >= (
        staged_table.greatest("_ingest_timestamp") or high_water_mark
    ):
        return metered_table.read_unstamped()
    return events.metered(read_input(lake.spark, data_dir, "raw_events"))


def get_staged_users(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return the latest version of each user."""
    df = read_or_compute(
        lake,
        silver.STAGED_USERS,
        lambda: users.staged(read_input(lake.spark, data_dir, "raw_users")),
    )
    return df.select(*users.STAGED_COLUMNS)


def get_user_ids(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return the distinct staged user IDs without resolving each user's latest version."""
    users_df = read_or_compute(
        lake, silver.STAGED_USERS, lambda: read_input(lake.spark, data_dir, "raw_users")
    )
    return users_df.select("user_id").distinct()


def get_keyed_users(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return the surrogate keys and user IDs of the user dimension."""
    dimension_df = read_or_compute(
        lake, gold.DIM_USERS, lambda: users.with_user_key(get_user_ids(lake, data_dir))
    )
    return dimension_df.select("user_key", "user_id")


def get_model_members(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return the model dimension without surrogate keys, for jobs that do not need them."""
    catalog_df = read_input(lake.spark, data_dir, "model_catalog")
    return read_or_compute(
        lake, silver.DIM_MODELS, lambda: dimensions.current_models(catalog_df)
    ).drop("model_key")


def get_keyed_models(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return the model dimension, including surrogate keys."""
    catalog_df = read_input(lake.spark, data_dir, "model_catalog")
    return read_or_compute(
        lake, silver.DIM_MODELS, lambda: dimensions.model_dimension(catalog_df)
    )


def get_keyed_users_and_models(lake: Lakehouse, data_dir: str) -> list[DataFrame]:
    """Run ``get_keyed_users`` and ``get_keyed_models``, generating keys concurrently if neither table exists."""
    return run_concurrently(
        lake.spark,
        lambda: get_keyed_users(lake, data_dir),
        lambda: get_keyed_models(lake, data_dir),
    )


def build_keyed_events(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Recompute the event fact rows from the staged events and the user and model dimensions."""
    return facts.event_fact(
        get_staged_events(lake, data_dir), *get_keyed_users_and_models(lake, data_dir)
    )
