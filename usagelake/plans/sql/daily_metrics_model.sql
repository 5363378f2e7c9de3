-- uses: stg_events
SELECT
    event_date, model, count(*) AS total_events, sum(tokens_used)::BIGINT AS total_tokens,
    sum(cost_usd)::DECIMAL(28, 6) AS total_cost, avg(latency_ms) AS avg_latency,
    count(DISTINCT user_id) AS unique_users
FROM stg_events
GROUP BY ALL
