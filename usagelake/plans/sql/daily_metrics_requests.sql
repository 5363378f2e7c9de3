-- The percentiles are exact here. The job's equal them in groups of up to some thousand events.
-- uses: stg_events
SELECT
    event_date, tenant_id, model, provider,
    count(*) AS total_requests, count(*) AS total_requests_count,
    count(*) FILTER (event_type = 'response') AS total_responses_count,
    sum(tokens_used)::BIGINT AS total_tokens, avg(latency_ms) AS avg_latency_ms,
    quantile_disc(latency_ms, 0.5) AS p50_latency_ms, quantile_disc(latency_ms, 0.95) AS p95_latency_ms,
    quantile_disc(latency_ms, 0.99) AS p99_latency_ms, max(latency_ms) AS max_latency_ms,
    sum(cost_usd)::DECIMAL(28, 6) AS total_cost_usd,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
FROM stg_events
WHERE event_type = 'request'
GROUP BY ALL
