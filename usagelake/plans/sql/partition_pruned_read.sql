-- uses: stg_events
SELECT
    event_date, provider, count(*) AS total_events, count(*) FILTER (event_type = 'error') AS error_events,
    sum(tokens_used)::BIGINT AS total_tokens, sum(cost_usd)::DECIMAL(28, 6) AS total_cost_usd
FROM stg_events
WHERE event_date BETWEEN '2024-03-25' AND '2024-03-31'
GROUP BY ALL
