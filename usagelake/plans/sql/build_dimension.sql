SELECT
    row_number() OVER (ORDER BY session_id NULLS FIRST, user_id NULLS FIRST, tenant_id NULLS FIRST)
        AS session_key,
    session_id, user_id, tenant_id
FROM raw_events
GROUP BY session_id, user_id, tenant_id
