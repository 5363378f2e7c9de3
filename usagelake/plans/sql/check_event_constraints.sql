SELECT
    _ingestion_batch_id, count(*) AS row_count,
    count(*) - count(event_id) AS null_event_id, count(*) - count(user_id) AS null_user_id,
    count(*) - count(event_type) AS null_event_type, count(*) - count(model) AS null_model,
    count(*) - count(event_timestamp) AS null_event_timestamp,
    count(*) FILTER (event_type NOT IN ('request', 'response', 'error')) AS bad_event_type,
    count(*) FILTER (tokens_used < 0) AS negative_tokens, count(*) FILTER (cost_usd < 0) AS negative_cost,
    count(*) FILTER (latency_ms < 0) AS negative_latency,
    count(*) FILTER (
        event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR model IS NULL OR event_timestamp IS NULL
        OR event_type NOT IN ('request', 'response', 'error')
        OR tokens_used < 0 OR cost_usd < 0 OR latency_ms < 0
    ) AS violating_rows
FROM raw_events
GROUP BY _ingestion_batch_id
