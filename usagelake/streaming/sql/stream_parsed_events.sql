-- uses: parsed_records
SELECT user_id, event_type, model, tokens_used, cost_usd, latency_ms, record_timestamp AS event_timestamp
FROM parsed_records
WHERE topic = 'user-events' AND record_value IS NOT NULL
