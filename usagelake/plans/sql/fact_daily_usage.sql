-- The mean is taken in whole millionths, with halves going up. The percentiles are exact here.
-- uses: events_with_keys
WITH dated AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_first_day
    FROM events_with_keys
    WHERE event_timestamp IS NOT NULL
)
SELECT
    date_key, model_key, user_key, tenant_id,
    count(*) FILTER (event_type = 'request') AS total_requests,
    sum(input_tokens)::BIGINT AS total_tokens_input, sum(output_tokens)::BIGINT AS total_tokens_output,
    sum(tokens_used)::BIGINT AS total_tokens, sum(cost_usd)::DECIMAL(18, 6) AS total_cost_usd,
    (((2000000 * sum(latency_ms) + count(*)) // (2 * count(*)))::BIGINT * 0.000001)::DECIMAL(18, 6)
        AS avg_latency_ms,
    quantile_disc(latency_ms, 0.5)::DECIMAL(18, 6) AS p50_latency_ms,
    quantile_disc(latency_ms, 0.95)::DECIMAL(18, 6) AS p95_latency_ms,
    quantile_disc(latency_ms, 0.99)::DECIMAL(18, 6) AS p99_latency_ms,
    max(latency_ms) AS max_latency_ms, count(DISTINCT user_id)::INTEGER AS unique_users,
    (count(DISTINCT user_id) FILTER (is_first_day))::INTEGER AS new_users,
    (count(DISTINCT user_id) FILTER (NOT is_first_day))::INTEGER AS returning_users
FROM dated
GROUP BY date_key, model_key, user_key, tenant_id
