-- uses: parsed_records
SELECT
    event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id, tenant_id,
    timestamp_text, record_timestamp, topic, record_partition, record_offset, event_timestamp, event_date
FROM parsed_records
