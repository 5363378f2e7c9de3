"""Silver-layer table specs: cleaned and validated data, and the model and date dimensions."""

from dataclasses import replace

from usagelake.functions.usage import EVENT_TYPES
from usagelake.tables.spec import TableSpec

AUDIT_TIMESTAMP_COLUMN = "_silver_timestamp"
# Roughly the number of parsed events that fit in one data file.
ROWS_PER_TIME_BUCKET = 2_000_000

# Every event staging strategy writes to this table, and all marts read from it.
STAGED_EVENTS = TableSpec(
    "silver",
    "events",
    "The latest delivery of each event, if valid",
    partition_by="event_date",
    dated_by="event_timestamp",
    stamp=AUDIT_TIMESTAMP_COLUMN,
    defaults={"load_run": "int(NULL)"},
)
METERED_EVENTS = replace(
    STAGED_EVENTS,
    name="metered_events",
    comment="Staged events with input and output tokens",
    defaults={},
)
REJECTED_EVENTS = TableSpec(
    "silver",
    "rejected_events",
    "Events that staging dropped, and why",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
STAGED_USERS = TableSpec(
    "silver",
    "stg_users",
    "The newest version of each user, normalised",
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="users",
    pii=True,
)
USERS = TableSpec(
    "silver", "users", "Users cleaned by rules, one per email", domain="users", pii=True
)
USER_KEYS = TableSpec(
    "silver", "user_keys", "Surrogate keys of users that never change", domain="users"
)
USER_POSITIONS = TableSpec(
    "silver", "user_positions", "The keys of dim_users alone", domain="users"
)
USER_HISTORY = TableSpec(
    "silver",
    "user_history",
    "Versions of each profile and when they held",
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="users",
    pii=True,
)

CLEAN_EVENTS = TableSpec(
    "silver",
    "clean_events",
    "Staged events that meet all constraints, with the key of their user",
    columns="""
        event_id STRING NOT NULL COMMENT 'The event',
        user_id STRING NOT NULL COMMENT 'The account that made the call',
        event_type STRING NOT NULL COMMENT 'request, response or error',
        model STRING NOT NULL COMMENT 'The model that served the call',
        provider STRING COMMENT 'Who ran the model',
        tokens_used INT COMMENT 'Input and output tokens together',
        cost_usd DECIMAL(18,6) COMMENT 'What the call cost, in US dollars',
        latency_ms INT COMMENT 'How long the call took, in milliseconds',
        event_timestamp TIMESTAMP NOT NULL COMMENT 'When it happened',
        event_date DATE NOT NULL COMMENT 'UTC date of event_timestamp',
        user_key BIGINT COMMENT 'Key in dim_users, or -1',
        _ingest_timestamp TIMESTAMP COMMENT 'When it was delivered',
        _silver_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built',
        _source_table STRING COMMENT 'The bronze table it came from'
    """,
    partition_by="event_date",
    checks={
        "bad_event_type": f"event_type IN {EVENT_TYPES}",
        "negative_tokens": "tokens_used >= 0",
        "negative_cost": "cost_usd >= 0",
        "negative_latency": "latency_ms >= 0",
    },
    stamp=AUDIT_TIMESTAMP_COLUMN,
)

CLEAN_USERS = TableSpec(
    "silver",
    "clean_users",
    "Staged users with an id and an email of their own",
    columns="""
        user_id STRING NOT NULL COMMENT 'The account',
        user_key BIGINT COMMENT 'Key in dim_users',
        first_name STRING,
        last_name STRING,
        email STRING NOT NULL COMMENT 'Trimmed and in lower case',
        email_hash STRING COMMENT 'SHA-256 of the email, for joins',
        phone STRING COMMENT 'Digits only',
        age INT,
        country STRING,
        signup_date DATE,
        _ingest_timestamp TIMESTAMP COMMENT 'When it was delivered',
        _silver_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built'
    """,
    unique=("email",),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="users",
    pii=True,
)

DIM_MODELS = TableSpec(
    "silver",
    "dim_models",
    "Every model of every provider, as last listed",
    columns="""
        model_key BIGINT NOT NULL,
        model_id STRING NOT NULL,
        model_name STRING NOT NULL,
        provider STRING NOT NULL,
        model_family STRING,
        context_window INT COMMENT 'In tokens',
        input_cost_per_1k DECIMAL(18,8) COMMENT 'US dollars for 1,000 input tokens',
        output_cost_per_1k DECIMAL(18,8) COMMENT 'US dollars for 1,000 output tokens',
        is_active BOOLEAN,
        _silver_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built'
    """,
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="reference",
)

DIM_DATE = TableSpec(
    "silver",
    "dim_date",
    "The calendar",
    columns="""
        date_key INT NOT NULL COMMENT 'yyyyMMdd',
        date_value DATE NOT NULL,
        year INT NOT NULL,
        quarter INT NOT NULL,
        month INT NOT NULL,
        month_name STRING NOT NULL,
        week_of_year INT NOT NULL COMMENT 'ISO 8601 week',
        day_of_week INT NOT NULL COMMENT 'From 1 for Sunday to 7',
        day_name STRING NOT NULL,
        is_weekend BOOLEAN NOT NULL,
        is_month_start BOOLEAN NOT NULL,
        is_month_end BOOLEAN NOT NULL,
        fiscal_quarter STRING COMMENT 'Such as FY2024-Q1'
    """,
    domain="reference",
)

# Tables written by streaming queries.
PARSED_VALUES = TableSpec(
    "silver",
    "parsed_values",
    "The user-events topic in typed columns",
    partition_by="record_date",
    dated_by="event_timestamp",
    stamp="processed_at",
)
STREAM_CLEAN_EVENTS = TableSpec(
    "silver",
    "stream_clean_events",
    "Streamed events with a user and a type, one per user and instant",
    partition_by="slab",
    dated_by="event_timestamp",
    slab_rows=ROWS_PER_TIME_BUCKET,
    stamp="processed_at",
)
EXPECTATION_LOG = TableSpec(
    "silver",
    "expectation_log",
    "Outcomes of the rules on streamed events",
    columns="""
        expectation STRING,
        batch BIGINT COMMENT 'The batch that changed the counts by this much; its first record holds',
        passed_rows BIGINT,
        failed_rows BIGINT,
        null_rows BIGINT COMMENT 'Rows that could not be judged',
        recorded_at TIMESTAMP
    """,
    stamp="recorded_at",
)
PARSING_LOG = replace(
    EXPECTATION_LOG,
    name="parsing_log",
    comment="Outcomes of the drop rules in the parsed stage",
)
DISTINCT_EVENTS = TableSpec(
    "silver",
    "distinct_events",
    "Streamed events without re-sends",
    partition_by="slab",
    dated_by="record_timestamp",
    slab_rows=ROWS_PER_TIME_BUCKET,
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
LATEST_EVENTS = replace(
    DISTINCT_EVENTS,
    name="latest_events",
    comment="The latest record of each streamed event",
)
