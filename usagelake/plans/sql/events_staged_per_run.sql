-- For each run, the staged events of everything delivered by then.
-- uses: ranked_deliveries, load_runs
SELECT
    event_id, user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id,
    tenant_id, event_timestamp, event_date, _ingest_timestamp, load_run
FROM ranked_deliveries
JOIN load_runs ON _ingest_timestamp < run_end
QUALIFY delivery_rank = min(delivery_rank) OVER (PARTITION BY load_run, event_id) AND is_valid
