-- uses: stg_events
SELECT
    event_date, tenant_id, model, provider, count(*) AS total_events,
    count(*) FILTER (event_type = 'request') AS total_requests,
    count(*) FILTER (event_type = 'response') AS total_responses,
    sum(tokens_used)::BIGINT AS total_tokens, avg(latency_ms) AS avg_latency_ms,
    sum(cost_usd)::DECIMAL(28, 6) AS total_cost, count(DISTINCT user_id) AS unique_users
FROM stg_events
GROUP BY ALL
