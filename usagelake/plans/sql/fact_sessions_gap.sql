-- uses: stg_events
WITH paused AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_time) > 1800000000 AS after_pause
    FROM stg_events
    WHERE event_timestamp IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS pauses
    FROM paused
)
SELECT
    user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    ((epoch_us(session_end) - epoch_us(session_start) + 30) // 60 * 0.000001)::DECIMAL(18, 6)
        AS session_duration_minutes,
    (count(*) FILTER (event_type = 'request'))::INTEGER AS requests_in_session,
    sum(tokens_used)::BIGINT AS tokens_in_session, sum(cost_usd)::DECIMAL(18, 6) AS cost_in_session_usd,
    list_sort(list_distinct(list(model))) AS models_used,
    (count(*) FILTER (event_type = 'error'))::INTEGER AS error_count, count(*) AS events_in_session
FROM numbered
GROUP BY user_id, pauses
