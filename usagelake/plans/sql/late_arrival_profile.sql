-- uses: stg_events
WITH arrivals AS (
    SELECT kept.cost_usd, kept.event_date, min(sent._ingest_timestamp) AS first_delivered
    FROM stg_events kept
    JOIN raw_events sent ON kept.event_id IS NOT DISTINCT FROM sent.event_id
    WHERE (
        kept.user_id, kept.event_type, kept.model, kept.provider, kept.tokens_used, kept.cost_usd, kept.latency_ms,
        kept.session_id, kept.tenant_id, kept.event_timestamp
    ) IS NOT DISTINCT FROM (
        sent.user_id, sent.event_type, sent.model, sent.provider, sent.tokens_used, sent.cost_usd, sent.latency_ms,
        sent.session_id, sent.tenant_id, sent.event_timestamp
    )
    GROUP BY kept.event_id, kept.cost_usd, kept.event_date
),
judged AS (
    SELECT lookback_days, cost_usd, timezone('UTC', first_delivered)::DATE - event_date > lookback_days AS is_later
    FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS lookback_days FROM arrivals WHERE event_date IS NOT NULL)
)
SELECT
    lookback_days, count(*) AS total_events, count(*) FILTER (is_later) AS later_events,
    coalesce(sum(cost_usd) FILTER (is_later), 0)::DECIMAL(28, 6) AS later_cost_usd,
    later_events / total_events AS later_share
FROM judged
GROUP BY lookback_days
