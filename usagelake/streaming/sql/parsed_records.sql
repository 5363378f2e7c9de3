-- Every record of the event topics with its parsed fields; "event" is null unless the value is a JSON object.
WITH texts AS (
    SELECT *, TRY(decode(record_value)) AS raw_value
    FROM stream_records
    WHERE topic IN ('user-events', 'api-calls', 'billing-events')
),
objects AS (
    SELECT *, CASE WHEN json_valid(raw_value) AND regexp_matches(raw_value, '^\s*\{') THEN raw_value END AS event
    FROM texts
),
fields AS (
    SELECT
        *,
        event ->> 'event_id' AS event_id, event ->> 'user_id' AS user_id,
        event ->> 'event_type' AS event_type, event ->> 'model' AS model, event ->> 'provider' AS provider,
        CASE WHEN json_type(event, '$.tokens_used') LIKE '%BIGINT'
            THEN TRY_CAST(event ->> 'tokens_used' AS INTEGER) END AS tokens_used,
        CASE WHEN json_type(event, '$.cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(event ->> 'cost_usd' AS DOUBLE) END AS cost_usd,
        CASE WHEN json_type(event, '$.latency_ms') LIKE '%BIGINT'
            THEN TRY_CAST(event ->> 'latency_ms' AS INTEGER) END AS latency_ms,
        event ->> 'session_id' AS session_id, event ->> 'tenant_id' AS tenant_id,
        event ->> 'timestamp' AS timestamp_text
    FROM objects
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(timestamp_text || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ)
    END AS event_timestamp,
    timezone('UTC', event_timestamp)::DATE AS event_date
FROM fields
