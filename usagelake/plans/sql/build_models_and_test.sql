-- uses: stg_events, stg_users, daily_metrics_requests, dim_users, shared_emails, users_without_id
SELECT 'stg_events' AS node, 'model' AS kind, 'silver' AS layer, count(*) AS row_count, 'success' AS status
FROM stg_events
UNION ALL
SELECT 'stg_users', 'model', 'silver', count(*), 'success' FROM stg_users
UNION ALL
SELECT 'daily_metrics_requests', 'model', 'gold', count(*), 'success' FROM daily_metrics_requests
UNION ALL
SELECT 'dim_users', 'model', 'gold', count(*), 'success' FROM dim_users
UNION ALL
SELECT 'test_unique_email', 'test', NULL, count(*), if(count(*) = 0, 'pass', 'fail') FROM shared_emails
UNION ALL
SELECT 'test_not_null_user_id', 'test', NULL, count(*), if(count(*) = 0, 'pass', 'fail') FROM users_without_id
