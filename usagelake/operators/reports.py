"""Build small DataFrames for run reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, get, lit
from pyspark.sql.types import StructType


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per table or stage, cast to the given DDL schema.

    The rows are embedded in the query plan as a literal, so unlike ``createDataFrame`` this starts no Python worker.
    """
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    values = explode(
        from_json(lit(json.dumps(string_rows)), "array<array<string>>")
    ).alias("values")
    fields = enumerate(StructType.fromDDL(schema))
    typed_cols = (
        get("values", index).cast(field.dataType).alias(field.name)
        for index, field in fields
    )
    return spark.range(1, numPartitions=1).select(values).select(*typed_cols)
