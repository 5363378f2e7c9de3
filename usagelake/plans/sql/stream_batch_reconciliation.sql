-- uses: stg_events, stream_upsert_events
WITH files AS (
    SELECT * FROM stg_events WHERE event_id IS NOT NULL
),
stream AS (
    SELECT * FROM stream_upsert_events WHERE event_type IN ('request', 'response', 'error')
)
SELECT
    if(files.event_id IS NULL, stream.event_date, files.event_date) AS event_date,
    CASE
        WHEN stream.event_id IS NULL THEN 'batch_only'
        WHEN files.event_id IS NULL THEN 'stream_only'
        WHEN files.user_id IS NOT DISTINCT FROM stream.user_id
            AND files.event_type IS NOT DISTINCT FROM stream.event_type
            AND files.model IS NOT DISTINCT FROM stream.model
            AND files.tokens_used IS NOT DISTINCT FROM stream.tokens_used THEN 'equal'
        ELSE 'different'
    END AS status,
    count(*) AS event_count,
    coalesce(sum(files.tokens_used), 0)::BIGINT AS batch_tokens,
    coalesce(sum(stream.tokens_used), 0)::BIGINT AS stream_tokens
FROM files
FULL JOIN stream ON files.event_id = stream.event_id
GROUP BY 1, 2
