-- uses: ranked_deliveries
SELECT
    event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id,
    tenant_id, event_timestamp, _ingest_timestamp,
    [
        name FOR name IN [
            if(user_id IS NOT NULL, NULL, 'valid_user_id'),
            if(event_type IN ('request', 'response', 'error'), NULL, 'valid_event_type'),
            if(tokens_used >= 0, NULL, 'valid_tokens'),
            if(cost_usd >= 0, NULL, 'valid_cost'),
            if(latency_ms >= 0, NULL, 'valid_latency')
        ] IF name IS NOT NULL
    ] AS failed_rules
FROM ranked_deliveries
WHERE delivery_rank = 1 AND NOT is_valid
