-- uses: events_with_keys
SELECT
    row_number() OVER (ORDER BY session_id) AS session_key, session_id,
    first(user_key ORDER BY event_timestamp, user_id) AS user_key, min(date_key) AS date_key,
    min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    ((epoch_us(session_end) - epoch_us(session_start) + 30) // 60 * 0.000001)::DECIMAL(18, 6)
        AS session_duration_minutes,
    (count(*) FILTER (event_type = 'request'))::INTEGER AS requests_in_session,
    sum(tokens_used)::BIGINT AS tokens_in_session, sum(cost_usd)::DECIMAL(18, 6) AS cost_in_session_usd,
    list_sort(list_distinct(list(model))) AS models_used,
    (count(*) FILTER (event_type = 'error'))::INTEGER AS error_count
FROM events_with_keys
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY session_id
