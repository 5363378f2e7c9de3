-- uses: stg_events
WITH dated AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_first_day
    FROM stg_events
    WHERE event_date IS NOT NULL
)
SELECT
    event_date, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT user_id) FILTER (is_first_day) AS new_users,
    count(DISTINCT user_id) FILTER (NOT is_first_day) AS returning_users,
    sum(if(is_first_day, cost_usd, 0))::DECIMAL(28, 6) AS new_cost_usd,
    sum(if(is_first_day, 0, cost_usd))::DECIMAL(28, 6) AS returning_cost_usd
FROM dated
GROUP BY event_date
