-- uses: api_user_records, stg_events, daily_metrics_tenant, model_performance
SELECT
    'bronze.events' AS table_name, 2 AS stage, count(*) AS row_count,
    sum(tokens_used)::BIGINT AS total_tokens, sum(cost_usd)::DECIMAL(28, 6) AS total_cost,
    NULL::BOOLEAN AS check_passed
FROM raw_events
UNION ALL
SELECT 'bronze.users', 1, count(*), NULL, NULL, NULL FROM api_user_records
UNION ALL
SELECT 'silver.users', 3, count(DISTINCT [lower(trim(email, ' '))]), NULL, NULL, NULL FROM api_user_records
UNION ALL
SELECT 'silver.events', 3, count(*), sum(tokens_used)::BIGINT, sum(cost_usd)::DECIMAL(28, 6), NULL
FROM stg_events
UNION ALL
SELECT 'gold.daily_metrics', 4, count(*), sum(total_tokens)::BIGINT, sum(total_cost)::DECIMAL(28, 6), true
FROM daily_metrics_tenant
UNION ALL
SELECT 'gold.model_performance', 4, count(*), sum(total_tokens)::BIGINT, sum(total_cost)::DECIMAL(28, 6), true
FROM model_performance
