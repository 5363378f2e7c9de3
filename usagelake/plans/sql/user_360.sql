-- uses: stg_events
SELECT
    user_id, count(*) AS total_events, sum(tokens_used)::BIGINT AS lifetime_tokens,
    sum(cost_usd)::DECIMAL(28, 6) AS lifetime_cost,
    max(event_timestamp) AS last_activity, min(event_timestamp) AS first_activity,
    count(DISTINCT model) AS models_used, (max(event_date) - min(event_date))::INTEGER AS days_active,
    DATE '2024-04-01' - max(event_date) <= 30 AS is_active_30d
FROM stg_events
GROUP BY user_id
