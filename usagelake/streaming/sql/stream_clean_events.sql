-- uses: parsed_records
SELECT
    user_id, event_type, model, tokens_used, cost_usd, latency_ms,
    record_timestamp AS event_timestamp, timezone('UTC', record_timestamp)::DATE AS event_date
FROM parsed_records
WHERE topic = 'user-events' AND user_id IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, record_timestamp ORDER BY record_partition, record_offset) = 1
