-- uses: ranked_deliveries, daily_metrics_tenant
WITH staged_before AS (
    SELECT *
    FROM ranked_deliveries
    WHERE _ingest_timestamp < '2024-03-25 00:00:00+00'
    QUALIFY delivery_rank = min(delivery_rank) OVER (PARTITION BY event_id) AND is_valid
)
SELECT *, (
    SELECT count(*)
    FROM staged_before AS earlier
    WHERE earlier.event_date IS NOT DISTINCT FROM metrics.event_date
        AND earlier.tenant_id IS NOT DISTINCT FROM metrics.tenant_id
        AND earlier.model IS NOT DISTINCT FROM metrics.model
        AND earlier.provider IS NOT DISTINCT FROM metrics.provider
) AS previous_events
FROM daily_metrics_tenant AS metrics
