-- uses: stream_clean_events
SELECT
    event_date, model, count(*) AS total_events, sum(tokens_used)::BIGINT AS total_tokens,
    sum(cost_usd) AS total_cost, avg(latency_ms) AS avg_latency, count(DISTINCT user_id) AS unique_users
FROM stream_clean_events
GROUP BY ALL
