-- uses: dim_users, stg_events
WITH usage AS (
    SELECT
        user_id,
        count(*) FILTER (event_type = 'request') AS requests,
        count(*) FILTER (event_type = 'request' AND is_recent) AS recent_requests,
        sum(cost_usd) FILTER (is_recent) AS recent_cost
    FROM (SELECT *, event_date BETWEEN '2024-03-02' AND '2024-03-31' AS is_recent FROM stg_events)
    GROUP BY user_id
)
SELECT
    user_key, user_id, email, first_name, last_name, country,
    timezone('UTC', dim_users.signup_date)::DATE AS signup_date,
    (DATE '2024-04-01' - timezone('UTC', dim_users.signup_date)::DATE)::INTEGER AS days_since_signup,
    coalesce(requests, 0) AS lifetime_requests, coalesce(lifetime_tokens, 0) AS lifetime_tokens,
    coalesce(lifetime_cost, 0)::DECIMAL(18, 6) AS lifetime_cost_usd,
    timezone('UTC', last_activity)::DATE AS last_activity_date, days_since_last_activity,
    coalesce(recent_requests, 0)::INTEGER AS last_30d_requests,
    coalesce(recent_cost, 0)::DECIMAL(18, 6) AS last_30d_cost_usd,
    user_segment, tier AS user_tier,
    least(1, greatest(0, coalesce(days_since_last_activity / 90, 1)))::DECIMAL(18, 6) AS risk_score
FROM dim_users
LEFT JOIN usage USING (user_id)
WHERE user_id IS NOT NULL
