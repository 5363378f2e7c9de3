-- The percentiles are exact here. The job's equal them in groups of up to some thousand events.
-- uses: stg_events
SELECT
    model, provider, timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour,
    count(*) AS total_calls, avg(latency_ms) AS avg_latency,
    quantile_disc(latency_ms, 0.5) AS p50_latency, quantile_disc(latency_ms, 0.95) AS p95_latency,
    quantile_disc(latency_ms, 0.99) AS p99_latency, max(latency_ms) AS max_latency,
    sum(tokens_used)::BIGINT AS total_tokens, sum(cost_usd)::DECIMAL(28, 6) AS total_cost
FROM stg_events
GROUP BY ALL
