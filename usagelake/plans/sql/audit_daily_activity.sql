SELECT
    timezone('UTC', log_timestamp)::DATE AS log_date, lower(trim(action, ' ')) AS action, count(*) AS entries,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT ip_address) AS unique_addresses,
    count(*) FILTER (status_code IN (401, 403)) AS refused,
    count(*) FILTER (status_code // 100 = 5) AS server_errors,
    avg(response_time_ms) FILTER (response_time_ms >= 0) AS avg_response_ms
FROM (SELECT DISTINCT * EXCLUDE (_ingest_timestamp) FROM raw_audit_logs)
GROUP BY 1, 2
