-- uses: stg_events
WITH user_dates AS (
    SELECT DISTINCT user_id, unnest([DATE '2024-03-01', DATE '2024-04-01']) AS as_of
    FROM raw_users
    WHERE user_id IS NOT NULL
),
standing AS (
    SELECT
        user_dates.user_id, as_of, coalesce(sum(cost_usd), 0) AS spent, as_of - max(event_date) AS idle,
        CASE
            WHEN idle <= 7 THEN 'active' WHEN idle <= 30 THEN 'recent' WHEN idle <= 90 THEN 'dormant'
            ELSE 'inactive'
        END AS segment
    FROM user_dates
    LEFT JOIN stg_events ON stg_events.user_id = user_dates.user_id AND event_date < as_of
    GROUP BY user_dates.user_id, as_of
)
SELECT
    earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS user_count,
    sum(later.spent)::DECIMAL(28, 6) AS lifetime_cost
FROM standing AS earlier
JOIN standing AS later ON earlier.user_id = later.user_id AND earlier.as_of < later.as_of
GROUP BY ALL
