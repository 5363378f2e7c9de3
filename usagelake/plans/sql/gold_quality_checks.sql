-- uses: daily_metrics_tenant, model_performance, dim_users
WITH users AS (
    SELECT
        *, count(email) OVER (PARTITION BY email) AS email_copies,
        count(user_key) OVER (PARTITION BY user_key) AS key_copies
    FROM dim_users
),
outcomes (table_name, expectation_type, column_name, element_count, unexpected_count) AS (
    SELECT 'daily_metrics_tenant', 'not_null', 'event_date', count(*), count(*) - count(event_date)
    FROM daily_metrics_tenant
    UNION ALL
    SELECT 'daily_metrics_tenant', 'not_null', 'tenant_id', count(*), count(*) - count(tenant_id)
    FROM daily_metrics_tenant
    UNION ALL
    SELECT 'daily_metrics_tenant', 'range', 'total_cost', count(*), count(*) FILTER (total_cost < 0)
    FROM daily_metrics_tenant
    UNION ALL
    SELECT 'model_performance', 'not_null', 'model', count(*), count(*) - count(model) FROM model_performance
    UNION ALL
    SELECT 'model_performance', 'range', 'max_latency', count(*), count(*) FILTER (max_latency < 0)
    FROM model_performance
    UNION ALL
    SELECT 'dim_users', 'not_null', 'user_id', count(*), count(*) - count(user_id) FROM users
    UNION ALL
    SELECT 'dim_users', 'unique', 'user_key', count(*), count(*) FILTER (key_copies > 1) FROM users
    UNION ALL
    SELECT 'dim_users', 'unique', 'email', count(*), count(*) FILTER (email_copies > 1) FROM users
    UNION ALL
    SELECT 'dim_users', 'in_set', 'tier', count(*),
        count(*) FILTER (tier NOT IN ('free', 'pro', 'business', 'enterprise'))
    FROM users
)
SELECT *, unexpected_count = 0 AS success FROM outcomes
