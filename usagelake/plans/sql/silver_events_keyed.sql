-- uses: stg_events, user_positions
SELECT
    stg_events.* EXCLUDE (session_id, tenant_id, _ingest_timestamp),
    coalesce(user_key, -1) AS user_key, _ingest_timestamp, 'bronze.raw_events' AS _source_table
FROM stg_events
LEFT JOIN user_positions USING (user_id)
WHERE event_id IS NOT NULL AND model IS NOT NULL AND event_timestamp IS NOT NULL
