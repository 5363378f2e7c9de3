SELECT
    'raw_events' AS table_name, 'bronze' AS layer, 'analytics' AS domain, false AS pii,
    'event_date' AS partition_column, count(*) AS row_count,
    count(DISTINCT [timezone('UTC', event_timestamp)::DATE]) AS partition_count
FROM raw_events
UNION ALL
SELECT 'raw_users', 'bronze', 'users', true, NULL, count(*), 0 FROM raw_users
UNION ALL
SELECT
    'raw_billing', 'bronze', 'finance', false, 'billing_period_start', count(*),
    count(DISTINCT [billing_period_start])
FROM raw_billing
UNION ALL
SELECT
    'raw_audit_logs', 'bronze', 'security', false, 'log_date', count(*),
    count(DISTINCT [timezone('UTC', log_timestamp)::DATE])
FROM raw_audit_logs
