-- uses: events_with_keys
SELECT
    'user' AS dimension, user_id, NULL AS model, NULL AS provider,
    count(*) AS event_count, sum(cost_usd)::DECIMAL(28, 6) AS total_cost_usd
FROM events_with_keys
WHERE user_key = -1
GROUP BY user_id
UNION ALL
SELECT 'model', NULL, model, provider, count(*), sum(cost_usd)::DECIMAL(28, 6)
FROM events_with_keys
WHERE model_key = -1
GROUP BY model, provider
