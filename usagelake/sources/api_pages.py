"""Parsing of landed responses from a paginated JSON API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from usagelake.operators.json_text import with_parsed_json

USER_FIELDS = (
    "user_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "age",
    "country",
    "created_at",
    "updated_at",
)


def parse_page_records(
    pages_df: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Explode each page whose ``body`` is a JSON array of objects into one row per record.

    Other bodies, such as errors and truncated responses, are skipped. Fields remain strings because bronze preserves
    the raw values. Lineage is tracked in ``page_id``, ``_source_file`` (the URL) and ``fetched_at``.
    """
    record_schema = StructType([StructField(name, StringType()) for name in fields])
    parsed_df = with_parsed_json(pages_df, "records", "body", ArrayType(record_schema))
    return parsed_df.filter("forall(records, record -> record IS NOT NULL)").select(
        inline("records"), "page_id", col("api_url").alias("_source_file"), "fetched_at"
    )
