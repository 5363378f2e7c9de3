-- uses: stg_users, stg_events
SELECT
    row_number() OVER (ORDER BY user_id NULLS FIRST) AS user_key,
    user_id, first_name, last_name, email, country, created_at AS signup_date,
    min(event_timestamp) AS first_activity, max(event_timestamp) AS last_activity,
    (max(event_date) - min(event_date))::INTEGER AS days_since_signup,
    (DATE '2024-04-01' - max(event_date))::INTEGER AS days_since_last_activity,
    count(DISTINCT event_id) AS lifetime_events, sum(tokens_used)::BIGINT AS lifetime_tokens,
    sum(cost_usd)::DECIMAL(28, 6) AS lifetime_cost,
    count(DISTINCT model) AS models_used, count(DISTINCT event_date) AS active_days,
    CASE
        WHEN days_since_last_activity <= 7 THEN 'active'
        WHEN days_since_last_activity <= 30 THEN 'recent'
        WHEN days_since_last_activity <= 90 THEN 'dormant'
        ELSE 'inactive'
    END AS user_segment,
    CASE
        WHEN sum(cost_usd) >= 1000 THEN 'enterprise'
        WHEN sum(cost_usd) >= 100 THEN 'business'
        WHEN sum(cost_usd) >= 10 THEN 'pro'
        ELSE 'free'
    END AS tier
FROM stg_users
LEFT JOIN stg_events USING (user_id)
GROUP BY user_id, first_name, last_name, email, country, created_at
