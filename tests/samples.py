"""Helpers for building small test inputs. All people, addresses and records in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from usagelake.sources.inputs import INPUT_SCHEMAS, input_location

Row = Mapping[str, Any] | Sequence[Any]


def at(time: str) -> datetime:
    """Parse a string like "03-01" or "03-01 12:30" as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{time}").replace(tzinfo=UTC)


def make_arrow_table(ddl_or_table: str, rows: Iterable[Row]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(ddl_or_table, ddl_or_table))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl_or_table: str, *rows: Row) -> DataFrame:
    """Create a DataFrame using a DDL schema or the schema of a named input table. Omitted values are null."""
    return spark.createDataFrame(make_arrow_table(ddl_or_table, rows))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort first and timestamps are in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def write_inputs(folder: Path, **tables: Iterable[Row]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            input_location(str(folder), name),
        )
    return str(folder)


def event(
    event_id: str | None,
    occurred_at: str | None = "01-10 12:00",
    delivered: str = "01-11",
    **changes,
) -> dict:
    """Build a raw_events row with valid defaults, overridden by ``changes``."""
    return {
        "event_id": event_id,
        "user_id": "ann",
        "event_type": "request",
        "model": "small",
        "provider": "north",
        "tokens_used": 10,
        "cost_usd": Decimal("0.5"),
        "latency_ms": 100,
        "session_id": "s1",
        "tenant_id": "t1",
        "event_timestamp": occurred_at and at(occurred_at),
        "_ingest_timestamp": at(delivered),
        "_source_file": f"events-{delivered}",
        **changes,
    }


def user(
    user_id: str | None, updated: str | None = None, delivered: str = "01-11", **changes
) -> dict:
    return {
        "user_id": user_id,
        "email": f"{user_id}@mail.example",
        "created_at": at("01-01"),
        "updated_at": updated and at(updated),
        "_ingest_timestamp": at(delivered),
        "_source_file": f"users-{delivered}",
        **changes,
    }


def make_log_record(
    offset: int,
    sent_at: str = "01-10 12:00",
    partition: int = 0,
    topic: str = "user-events",
    **changes,
) -> dict:
    """Build a message log record whose JSON event payload has valid defaults, overridden by ``changes``."""
    payload = {
        "event_id": f"e{offset}",
        "user_id": "ann",
        "event_type": "request",
        "model": "small",
        "provider": "north",
        "tokens_used": 10,
        "cost_usd": 0.5,
        "latency_ms": 100,
        "timestamp": at(sent_at).isoformat(),
        **changes,
    }
    return {
        "topic": topic,
        "record_partition": partition,
        "record_offset": offset,
        "record_timestamp": at(sent_at),
        "record_value": json.dumps(payload).encode(),
    }


def executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
