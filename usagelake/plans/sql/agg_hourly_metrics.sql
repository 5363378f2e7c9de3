-- Mean and rate are taken in whole millionths, with halves going up. The percentile is exact here.
-- uses: events_with_keys
SELECT
    strftime(timezone('UTC', event_timestamp), '%Y%m%d%H')::INTEGER AS hour_key, date_key, model_key,
    count(*) FILTER (event_type = 'request') AS total_requests,
    sum(tokens_used)::BIGINT AS total_tokens, sum(cost_usd)::DECIMAL(18, 6) AS total_cost_usd,
    (((2000000 * sum(latency_ms) + count(*)) // (2 * count(*)))::BIGINT * 0.000001)::DECIMAL(18, 6)
        AS avg_latency_ms,
    quantile_disc(latency_ms, 0.95)::DECIMAL(18, 6) AS p95_latency_ms,
    count(DISTINCT user_id)::INTEGER AS unique_users,
    ((2000000 * count(*) FILTER (event_type = 'error') + count(*)) // (2 * count(*)) * 0.000001)::DECIMAL(18, 6)
        AS error_rate
FROM events_with_keys
WHERE event_timestamp IS NOT NULL
GROUP BY hour_key, date_key, model_key
