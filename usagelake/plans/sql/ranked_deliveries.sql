-- Every delivery of an event with its rank, from 1 for the one that counts, and whether it is valid.
SELECT
    *,
    timezone('UTC', event_timestamp)::DATE AS event_date,
    row_number() OVER (
        PARTITION BY event_id
        ORDER BY
            _ingest_timestamp DESC, user_id DESC NULLS LAST, event_type DESC NULLS LAST,
            model DESC NULLS LAST, provider DESC NULLS LAST, tokens_used DESC NULLS LAST,
            cost_usd DESC NULLS LAST, latency_ms DESC NULLS LAST, session_id DESC NULLS LAST,
            tenant_id DESC NULLS LAST, event_timestamp DESC NULLS LAST, payload DESC NULLS LAST
    ) AS delivery_rank,
    (
        user_id IS NOT NULL AND event_type IN ('request', 'response', 'error')
        AND tokens_used >= 0 AND cost_usd >= 0 AND latency_ms >= 0
    ) IS TRUE AS is_valid
FROM raw_events
