-- uses: parsed_records
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour, model, provider,
    count(*) AS total_calls, count(*) FILTER (event_type = 'error') AS error_calls,
    error_calls / total_calls AS error_rate, sum(tokens_used)::BIGINT AS total_tokens,
    avg(latency_ms) AS avg_latency, max(latency_ms) AS max_latency
FROM parsed_records
WHERE event_timestamp IS NOT NULL AND event_type IN ('request', 'response', 'error')
GROUP BY hour, model, provider
