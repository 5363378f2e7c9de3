"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Explicit schemas avoid schema inference, which launches a Spark job and depends on which file is read first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FILE_LINES_SCHEMA = (
    "file_path STRING, line_no BIGINT, landed_at TIMESTAMP, line_text STRING"
)

INPUT_SCHEMAS = {
    "raw_events": """
        event_id STRING COMMENT 'The event; it may be delivered more than once',
        user_id STRING COMMENT 'The account that made the call',
        event_type STRING COMMENT 'request, response or error',
        model STRING COMMENT 'The model that served the call',
        provider STRING COMMENT 'Who ran the model',
        tokens_used INT COMMENT 'Input and output tokens together',
        cost_usd DECIMAL(18,6) COMMENT 'What the call cost, in US dollars',
        latency_ms INT COMMENT 'How long the call took, in milliseconds',
        session_id STRING COMMENT 'The session, as named by the client',
        tenant_id STRING COMMENT 'The paying organisation',
        event_timestamp TIMESTAMP COMMENT 'When it happened, by the clock of the client',
        payload STRING COMMENT 'Further details as a JSON object',
        _ingest_timestamp TIMESTAMP COMMENT 'When it was delivered',
        _source_file STRING COMMENT 'The file it came in',
        _ingestion_batch_id STRING COMMENT 'The load it came in'
    """,
    "raw_users": """
        user_id STRING COMMENT 'The account; it has a row for every version delivered',
        first_name STRING,
        last_name STRING,
        email STRING,
        phone STRING,
        age STRING COMMENT 'As typed by the user',
        country STRING,
        created_at TIMESTAMP COMMENT 'When the user signed up',
        updated_at TIMESTAMP COMMENT 'When this version was made',
        _ingest_timestamp TIMESTAMP COMMENT 'When it was delivered',
        _source_file STRING COMMENT 'The file it came in'
    """,
    "raw_billing": """
        billing_id STRING COMMENT 'The invoice; it comes again when its status changes',
        user_id STRING,
        subscription_id STRING,
        amount DECIMAL(18,6) COMMENT 'Negative for credits',
        currency STRING,
        status STRING,
        billing_period_start DATE COMMENT 'First day billed',
        billing_period_end DATE COMMENT 'Last day billed',
        created_at TIMESTAMP COMMENT 'When it was issued',
        _ingest_timestamp TIMESTAMP COMMENT 'When it was delivered'
    """,
    "raw_audit_logs": """
        log_id STRING,
        user_id STRING,
        action STRING COMMENT 'What was done in the account console',
        resource_type STRING,
        resource_id STRING,
        ip_address STRING,
        user_agent STRING,
        status_code INT COMMENT 'HTTP status',
        response_time_ms INT,
        log_timestamp TIMESTAMP COMMENT 'When it happened',
        _ingest_timestamp TIMESTAMP COMMENT 'When it was delivered'
    """,
    "stream_records": """
        record_offset BIGINT, topic STRING, record_partition INT, record_timestamp TIMESTAMP,
        record_value BINARY
    """,
    "user_api_pages": "page_id BIGINT, api_url STRING, fetched_at TIMESTAMP, body STRING",
    "api_call_lines": _FILE_LINES_SCHEMA,
    "billing_csv_lines": _FILE_LINES_SCHEMA,
    "model_catalog": """
        model_id STRING, model_name STRING, provider STRING, model_family STRING, context_window INT,
        input_cost_per_1k DECIMAL(18,8), output_cost_per_1k DECIMAL(18,8), is_active BOOLEAN,
        listed_at TIMESTAMP
    """,
}


def input_location(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_location(data_dir, table_name)
    )
