-- uses: stg_events_incremental, stg_events
WITH sides AS (
    SELECT * EXCLUDE (load_run), true AS is_stored FROM stg_events_incremental
    UNION ALL
    SELECT *, false FROM stg_events
)
SELECT
    event_id,
    CASE
        WHEN NOT bool_or(is_stored) THEN 'missing'
        WHEN bool_and(is_stored) THEN 'withdrawn'
        WHEN count(*) > 2 THEN 'duplicated'
        WHEN count(DISTINCT row(
            user_id, event_type, model, provider, tokens_used, cost_usd, latency_ms, session_id, tenant_id,
            event_timestamp, event_date
        )) > 1 THEN 'stale'
    END AS problem,
    count(*) FILTER (is_stored) AS stored_rows,
    sum(if(is_stored, cost_usd, 0))::DECIMAL(28, 6) AS stored_cost_usd,
    sum(if(is_stored, 0, cost_usd))::DECIMAL(28, 6) AS rebuilt_cost_usd
FROM sides
GROUP BY event_id
HAVING problem IS NOT NULL
