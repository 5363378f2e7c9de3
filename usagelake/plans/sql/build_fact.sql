-- uses: events_with_keys
SELECT
    event_id, date_key, model_key, user_key, tenant_id, session_id, event_type,
    tokens_used, cost_usd, latency_ms
FROM events_with_keys
