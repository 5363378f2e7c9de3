-- uses: ranked_deliveries
SELECT
    event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id,
    tenant_id, event_timestamp, event_date, _ingest_timestamp
FROM ranked_deliveries
WHERE delivery_rank = 1 AND is_valid
