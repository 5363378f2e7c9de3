WITH offered AS (
    SELECT
        count(*) AS rows_read,
        count(*) FILTER (
            event_type NOT IN ('request', 'response', 'error')
            OR tokens_used < 0 OR cost_usd < 0 OR latency_ms < 0
        ) AS rows_failed
    FROM raw_events
)
SELECT 'warn' AS policy, *, rows_read AS rows_written, true AS published FROM offered
UNION ALL
SELECT 'drop', *, rows_read - rows_failed, true FROM offered
UNION ALL
SELECT 'fail', *, if(rows_failed = 0, rows_read, 0), rows_failed = 0 FROM offered
