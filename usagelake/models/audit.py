"""Transformations for the account console's audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lower,
    trim,
    when,
)

from usagelake.functions.dates import utc_date

# The business columns of a log entry, excluding ingestion metadata.
ENTRY_COLUMNS = (
    "log_id",
    "user_id",
    "action",
    "resource_type",
    "resource_id",
    "ip_address",
    "user_agent",
    "status_code",
    "response_time_ms",
    "log_timestamp",
)


def with_log_date(logs: DataFrame) -> DataFrame:
    return logs.withColumn("log_date", utc_date("log_timestamp"))


def daily_activity(logs: DataFrame) -> DataFrame:
    """Aggregate traffic, error and latency metrics per day and action. Redelivered entries are deduplicated."""
    status = col("status_code")
    response_time = col("response_time_ms")
    return (
        with_log_date(logs.select(*ENTRY_COLUMNS).distinct())
        .groupBy("log_date", lower(trim("action")).alias("action"))
        .agg(
            count("*").alias("entries"),
            count_distinct("user_id").alias("unique_users"),
            count_distinct("ip_address").alias("unique_addresses"),
            count_if(status.isin(401, 403)).alias("refused"),
            count_if(status.between(500, 599)).alias("server_errors"),
            avg(when(response_time >= 0, response_time)).alias("avg_response_ms"),
        )
    )
