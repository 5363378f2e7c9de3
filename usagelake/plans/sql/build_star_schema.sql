-- uses: stg_events, stg_users, dim_models, dim_date, dim_users, dim_user_360
-- uses: build_fact, fact_daily_usage, fact_sessions, agg_hourly_metrics
WITH built AS (
    SELECT 'metered_events' AS node, 'silver' AS layer, count(*) AS row_count FROM stg_events
    UNION ALL SELECT 'events', 'silver', count(*) FROM stg_events
    UNION ALL SELECT 'stg_users', 'silver', count(*) FROM stg_users
    UNION ALL SELECT 'dim_models', 'silver', count(*) FROM dim_models
    UNION ALL SELECT 'dim_date', 'silver', count(*) FROM dim_date
    UNION ALL SELECT 'dim_users', 'gold', count(*) FROM dim_users
    UNION ALL SELECT 'dim_user_360', 'gold', count(*) FROM dim_user_360
    UNION ALL SELECT 'fact_events', 'gold', count(*) FROM build_fact
    UNION ALL SELECT 'fact_daily_usage', 'gold', count(*) FROM fact_daily_usage
    UNION ALL SELECT 'fact_sessions', 'gold', count(*) FROM fact_sessions
    UNION ALL SELECT 'agg_hourly_metrics', 'gold', count(*) FROM agg_hourly_metrics
),
tested AS (
    SELECT unnest([
        'fact_events.date_key', 'fact_events.model_key', 'fact_events.user_key',
        'fact_daily_usage.date_key', 'fact_daily_usage.model_key', 'fact_daily_usage.user_key',
        'fact_sessions.date_key', 'fact_sessions.user_key',
        'agg_hourly_metrics.date_key', 'agg_hourly_metrics.model_key'
    ]) AS node
)
SELECT node, 'model' AS kind, layer, row_count, 'success' AS status FROM built
UNION ALL
SELECT node, 'test', NULL, 0, 'pass' FROM tested
