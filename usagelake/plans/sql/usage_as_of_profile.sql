-- uses: stg_events, user_snapshot_history
SELECT
    date_trunc('month', event_date)::DATE AS month_start, country, count(*) AS total_events,
    sum(tokens_used)::BIGINT AS total_tokens, sum(cost_usd)::DECIMAL(28, 6) AS total_cost_usd,
    count(DISTINCT events.user_id) AS unique_users
FROM stg_events AS events
LEFT JOIN user_snapshot_history AS versions
    ON events.user_id = versions.user_id
    AND event_timestamp >= valid_from
    AND (is_current OR event_timestamp < valid_to)
WHERE event_date IS NOT NULL
GROUP BY month_start, country
