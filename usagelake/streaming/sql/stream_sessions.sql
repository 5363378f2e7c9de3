-- uses: parsed_records
WITH paused AS (
    SELECT *, epoch_us(record_timestamp) - epoch_us(lag(record_timestamp) OVER in_time) > 1800000000 AS after_pause
    FROM parsed_records
    WHERE user_id IS NOT NULL AND event_type IN ('request', 'response', 'error')
    WINDOW in_time AS (PARTITION BY user_id ORDER BY record_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY record_timestamp) AS pauses
    FROM paused
)
SELECT
    user_id, min(record_timestamp) AS session_start, max(record_timestamp) AS session_end,
    count(*) AS records_in_session, count(*) FILTER (event_type = 'error') AS error_count,
    sum(tokens_used)::BIGINT AS tokens_in_session
FROM numbered
GROUP BY user_id, pauses
