"""Helpers for running NumPy code in Spark tasks, on small blocks of rows to bound memory usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.types import StructType

import usagelake
from usagelake.functions.quoting import quote_name
from usagelake.llm.text_arrays import run_offsets
from usagelake.storage import get_shared_dir, write_new_file

Columns = Mapping[str, np.ndarray | pa.Array]

BLOCK_SIZE = 1 << 20

# Spark's default Arrow batches are much larger than a block, and use off-heap memory on both the JVM and Python sides.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def blocks(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Yield slices of a string or list array of about ``block_size`` bytes or elements each. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).to_numpy() + 1, dtype=np.int64)
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(end_offsets // block_size).tolist())
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[..., Columns],
    block_size: int = BLOCK_SIZE,
    along: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``compute`` to each block of ``source``, which must not contain nulls, and add the resulting columns.

    The columns in ``along`` are passed as extra arguments. No other columns are sent to Python, and there is no shuffle.
    """
    result_type = StructType.fromDDL(schema)

    def compute_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = [
                *map(
                    _downcast_large_string,
                    batch if isinstance(batch, tuple) else [batch],
                )
            ]
            for block in blocks(arguments[0], block_size):
                columns = compute(*(argument[block] for argument in arguments))
                yield pa.record_batch(columns).select(
                    result_type.names
                ).to_struct_array()

    _configure_session(df.sparkSession)
    result = arrow_udf(compute_blocks, result_type)(source, *along)
    passthrough_cols = df.drop(*result_type.names).columns
    # A filter on the result cannot be pushed down through a generator, which prevents Spark from running the UDF twice.
    return df.select(*map(quote_name, passthrough_cols), inline(array(result)))


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``compute`` to the Arrow batches of each partition and return the rows it yields."""
    output_cols = StructType.fromDDL(schema).names

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        downcast_batches = (
            pa.record_batch(
                [*map(_downcast_large_string, batch.columns)], batch.schema.names
            )
            for batch in batches
        )
        return (
            pa.record_batch(columns).select(output_cols)
            for columns in compute(downcast_batches)
        )

    _configure_session(df.sparkSession)
    return df.mapInArrow(compute_partition, schema)


def _downcast_large_string(values: pa.Array) -> pa.Array:
    return values.cast(pa.string()) if pa.types.is_large_string(values.type) else values


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless already configured, and ship this library to the executors.

    The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so that executors can import it without having it installed."""
    package_dir = Path(usagelake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_new_file(spark, get_shared_dir(spark), ".zip", buffer.getvalue())
    )
