-- uses: parsed_records
SELECT DISTINCT ON (event_id)
    event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id, tenant_id,
    event_timestamp, event_date, record_timestamp, topic, record_partition, record_offset
FROM parsed_records
WHERE event_id IS NOT NULL
ORDER BY event_id, record_timestamp DESC, topic DESC, record_partition DESC, record_offset DESC
