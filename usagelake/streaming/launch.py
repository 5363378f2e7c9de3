"""Registry of the named message log streams and their standard tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from usagelake.sources.message_log import MessageLog
from usagelake.streaming import chain, events, ingestion, sessions
from usagelake.streaming.sinks import StreamOptions, await_streams
from usagelake.tables import bronze, gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.spec import TableSpec
from usagelake.tables.table import Table


def _start_chain(
    log: MessageLog, raw: Table, clean: Table, outcomes: Table, options: StreamOptions
) -> list[StreamingQuery]:
    raw_query = chain.start_raw(log, raw, options)
    if options.interval:
        return [raw_query, chain.start_clean(raw, clean, outcomes, options)]
    # An availableNow query only reads data present when it starts, so the upstream query must finish first.
    await_streams(raw_query)
    return [chain.start_clean(raw, clean, outcomes, options)]


# Maps each stream name to its start function and the specs of the tables passed to it.
STREAMS: dict[str, tuple[Callable, tuple[TableSpec, ...]]] = {
    "events": (ingestion.start_events, (bronze.STREAM_EVENTS,)),
    "quarantine": (
        ingestion.start_sorting,
        (bronze.USABLE_EVENTS, bronze.FAULTY_RECORDS),
    ),
    "clean": (
        _start_chain,
        (bronze.STREAM_VALUES, silver.STREAM_CLEAN_EVENTS, silver.EXPECTATION_LOG),
    ),
    "distinct": (events.start_distinct, (silver.DISTINCT_EVENTS,)),
    "latest": (events.start_latest, (silver.LATEST_EVENTS,)),
    "hourly": (events.start_hourly, (gold.STREAM_HOURLY_METRICS,)),
    "keyed": (
        events.start_keyed,
        (gold.DIM_USERS, silver.DIM_MODELS, gold.STREAM_FACT_EVENTS),
    ),
    "sessions": (sessions.start_sessions, (gold.STREAM_SESSIONS,)),
}


def launch_stream(
    name: str, log: MessageLog, lake: Lakehouse, options: StreamOptions
) -> list[StreamingQuery]:
    """Start the queries that make up the named stream."""
    start_fn, specs = STREAMS[name]
    queries = start_fn(log, *map(lake.table, specs), options)
    return queries if isinstance(queries, list) else [queries]
