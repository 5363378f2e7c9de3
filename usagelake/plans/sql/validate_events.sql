WITH checked AS (
    SELECT *, count(event_id) OVER (PARTITION BY event_id) AS copies FROM raw_events
),
outcomes (expectation_type, column_name, element_count, known, unexpected_count) AS (
    SELECT 'not_null', 'event_id', count(*), count(event_id), count(*) - count(event_id) FROM checked
    UNION ALL
    SELECT 'not_null', 'user_id', count(*), count(user_id), count(*) - count(user_id) FROM checked
    UNION ALL
    SELECT 'unique', 'event_id', count(*), count(event_id), count(*) FILTER (copies > 1) FROM checked
    UNION ALL
    SELECT 'in_set', 'event_type', count(*), count(event_type),
        count(*) FILTER (event_type NOT IN ('request', 'response', 'error'))
    FROM checked
    UNION ALL
    SELECT 'regex', 'model', count(*), count(model), count(*) FILTER (NOT regexp_full_match(model, '[a-z0-9.-]+'))
    FROM checked
    UNION ALL
    SELECT 'range', 'tokens_used', count(*), count(tokens_used), count(*) FILTER (tokens_used < 0) FROM checked
    UNION ALL
    SELECT 'range', 'cost_usd', count(*), count(cost_usd), count(*) FILTER (cost_usd < 0) FROM checked
    UNION ALL
    SELECT 'range', 'latency_ms', count(*), count(latency_ms), count(*) FILTER (latency_ms < 0) FROM checked
)
SELECT
    expectation_type, column_name, element_count, element_count - known AS null_count, unexpected_count,
    unexpected_count = 0 AS success
FROM outcomes
