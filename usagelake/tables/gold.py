"""Gold-layer table specs: facts, dimensions and metrics for reporting."""

from usagelake.tables.spec import TableSpec

AUDIT_TIMESTAMP_COLUMN = "_gold_timestamp"

DAILY_METRICS = TableSpec(
    "gold",
    "daily_metrics",
    "Usage per day, tenant, model and provider",
    partition_by="event_date",
    cluster_by=("tenant_id",),
    stamp="_computed_at",
    statistics="table",
)

MODEL_PERFORMANCE = TableSpec(
    "gold",
    "model_performance",
    "Latency, tokens and cost per model, provider and hour",
    partition_by="event_date",
    dated_by="hour",
    cluster_by=("model", "hour"),
    stamp="_computed_at",
    statistics="table",
)

AGGREGATED_DAYS = TableSpec(
    "gold",
    "aggregated_days",
    "The version of each silver day that the nightly job summed up",
)

DAILY_REQUESTS = TableSpec(
    "gold",
    "daily_metrics_requests",
    "Requests per day, tenant, model and provider",
    partition_by="event_date",
    cluster_by=("model", "tenant_id"),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    statistics="table",
)

DIM_USERS = TableSpec(
    "gold",
    "dim_users",
    "Users with lifetime usage, activity segment and spending tier",
    cluster_by=("user_key",),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    statistics="table",
    domain="users",
    pii=True,
)

DAILY_MODEL_METRICS = TableSpec(
    "gold",
    "daily_model_metrics",
    "Usage per day and model",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
USER_360 = TableSpec(
    "gold",
    "user_360",
    "Lifetime usage per user",
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="users",
)
FACT_EVENTS = TableSpec(
    "gold", "fact_events", "Events with surrogate keys", stamp="_fact_timestamp"
)

FACT_DAILY_USAGE = TableSpec(
    "gold",
    "fact_daily_usage",
    "Usage per day, model, user and tenant",
    columns="""
        date_key INT NOT NULL COMMENT 'Key in dim_date',
        model_key BIGINT NOT NULL COMMENT 'Key in dim_models, or -1',
        user_key BIGINT COMMENT 'Key in dim_users, or -1',
        tenant_id STRING,
        total_requests BIGINT COMMENT 'Request events; the other measures cover all events',
        total_tokens_input BIGINT COMMENT 'From the payloads that state it',
        total_tokens_output BIGINT COMMENT 'From the payloads that state it',
        total_tokens BIGINT,
        total_cost_usd DECIMAL(18,6),
        avg_latency_ms DECIMAL(18,6),
        p50_latency_ms DECIMAL(18,6),
        p95_latency_ms DECIMAL(18,6),
        p99_latency_ms DECIMAL(18,6),
        max_latency_ms INT,
        unique_users INT COMMENT 'Above 1 only for unknown users',
        new_users INT COMMENT 'Users first seen on this day',
        returning_users INT,
        _gold_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built'
    """,
    cluster_by=("date_key", "model_key"),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    statistics="columns",
    tags={"aggregation": "daily"},
)

FACT_SESSIONS = TableSpec(
    "gold",
    "fact_sessions",
    "Usage per client session",
    columns="""
        session_key BIGINT NOT NULL,
        session_id STRING NOT NULL,
        user_key BIGINT NOT NULL COMMENT 'Key in dim_users of the user of the first event, or -1',
        date_key INT NOT NULL COMMENT 'Key in dim_date of the start',
        session_start TIMESTAMP,
        session_end TIMESTAMP,
        session_duration_minutes DECIMAL(18,6),
        requests_in_session INT,
        tokens_in_session BIGINT,
        cost_in_session_usd DECIMAL(18,6),
        models_used ARRAY<STRING> COMMENT 'Distinct and sorted',
        error_count INT,
        _gold_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built'
    """,
    cluster_by=("date_key", "user_key"),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    statistics="columns",
    tags={"aggregation": "session"},
)

DIM_USER_360 = TableSpec(
    "gold",
    "dim_user_360",
    "Users with lifetime and recent usage, segment, tier and churn risk",
    columns="""
        user_key BIGINT NOT NULL COMMENT 'Key in dim_users',
        user_id STRING NOT NULL,
        email STRING,
        first_name STRING,
        last_name STRING,
        country STRING,
        signup_date DATE,
        days_since_signup INT,
        lifetime_requests BIGINT,
        lifetime_tokens BIGINT,
        lifetime_cost_usd DECIMAL(18,6),
        last_activity_date DATE,
        days_since_last_activity INT,
        last_30d_requests INT COMMENT 'In the 30 days before the as-of date',
        last_30d_cost_usd DECIMAL(18,6) COMMENT 'In the 30 days before the as-of date',
        user_segment STRING COMMENT 'active, recent, dormant or inactive',
        user_tier STRING COMMENT 'free, pro, business or enterprise',
        risk_score DECIMAL(18,6) COMMENT 'From 0 when just active to 1 after 90 idle days',
        _gold_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built'
    """,
    cluster_by=("user_key",),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    statistics="columns",
    domain="users",
    pii=True,
)

HOURLY_METRICS = TableSpec(
    "gold",
    "agg_hourly_metrics",
    "Usage per hour and model",
    columns="""
        hour_key INT NOT NULL COMMENT 'yyyyMMddHH in UTC',
        date_key INT NOT NULL COMMENT 'Key in dim_date',
        model_key BIGINT NOT NULL COMMENT 'Key in dim_models, or -1',
        total_requests BIGINT COMMENT 'Request events; the other measures cover all events',
        total_tokens BIGINT,
        total_cost_usd DECIMAL(18,6),
        avg_latency_ms DECIMAL(18,6),
        p95_latency_ms DECIMAL(18,6),
        unique_users INT,
        error_rate DECIMAL(18,6) COMMENT 'Share of error events',
        _gold_timestamp TIMESTAMP NOT NULL COMMENT 'When this table was built'
    """,
    cluster_by=("hour_key",),
    stamp=AUDIT_TIMESTAMP_COLUMN,
    statistics="columns",
    tags={"aggregation": "hourly"},
)

LATENCY_SKETCHES = TableSpec(
    "gold",
    "latency_sketches",
    "Mergeable latency summaries per model and day",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
USER_SKETCHES = TableSpec(
    "gold",
    "user_sketches",
    "Mergeable summaries of each day's users",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
CHURN_SCORES = TableSpec(
    "gold",
    "churn_scores",
    "Each user's chance of churning",
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="users",
)
CHURN_MODELS = TableSpec(
    "gold",
    "churn_models",
    "Trained churn models and their quality at the scoring date",
    columns="""
        location STRING COMMENT 'Where the model is stored; null if there was nothing to learn from',
        trained_at DATE,
        scored_at DATE,
        users BIGINT,
        churn_rate DOUBLE,
        squared_error DOUBLE COMMENT 'Mean squared error of the scores',
        constant_error DOUBLE COMMENT 'The same for always predicting the training churn rate',
        auc DOUBLE COMMENT 'Area under the ROC curve of the scores',
        idle_auc DOUBLE COMMENT 'The same for ranking users by idle days'
    """,
)

# Tables written by streaming queries.
STREAM_DAILY_METRICS = TableSpec(
    "gold",
    "stream_daily_metrics",
    "Streamed usage per day and model",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
STREAM_USER_360 = TableSpec(
    "gold",
    "stream_user_360",
    "Streamed usage per user",
    stamp=AUDIT_TIMESTAMP_COLUMN,
    domain="users",
)
STREAM_HOURLY_METRICS = TableSpec(
    "gold",
    "stream_hourly_metrics",
    "Streamed usage per hour, model and provider",
    columns="""
        hour TIMESTAMP,
        model STRING,
        provider STRING,
        total_calls BIGINT,
        error_calls BIGINT,
        error_rate DOUBLE,
        total_tokens BIGINT,
        avg_latency DOUBLE,
        max_latency INT,
        total_latency BIGINT,
        timed_calls BIGINT COMMENT 'Calls with a latency',
        last_batch BIGINT COMMENT 'The last batch of the stream that added to the row',
        _gold_timestamp TIMESTAMP COMMENT 'When the day last changed',
        event_date DATE COMMENT 'UTC date of the hour'
    """,
    partition_by="event_date",
    dated_by="hour",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
STREAM_SESSIONS = TableSpec(
    "gold",
    "stream_sessions",
    "Runs of each user's streamed activity, open ones included",
    columns="""
        user_id STRING,
        session_start TIMESTAMP COMMENT 'Time of the first record',
        session_end TIMESTAMP COMMENT 'Time of the last record so far',
        records_in_session BIGINT,
        error_count BIGINT,
        tokens_in_session BIGINT,
        end_date DATE COMMENT 'UTC date of session_end; null while the session is open',
        _gold_timestamp TIMESTAMP COMMENT 'When the session last changed'
    """,
    partition_by="end_date",
    dated_by="session_end",
    stamp=AUDIT_TIMESTAMP_COLUMN,
)
STREAM_FACT_EVENTS = TableSpec(
    "gold",
    "stream_fact_events",
    "Streamed events with surrogate keys",
    partition_by="record_date",
    dated_by="record_timestamp",
    stamp="_fact_timestamp",
)
