-- uses: parsed_records, stream_clean_events
WITH rules (expectation, action) AS (
    VALUES
        ('valid_json', 'drop'), ('valid_user_id', 'warn'), ('valid_event_type', 'warn'),
        ('valid_tokens', 'warn'), ('valid_cost', 'warn')
),
verdicts (tested, passed) AS (
    SELECT 'valid_json', record_value IS NOT NULL FROM parsed_records WHERE topic = 'user-events'
    UNION ALL
    SELECT 'valid_user_id', user_id IS NOT NULL FROM stream_clean_events
    UNION ALL
    SELECT 'valid_event_type', event_type IN ('request', 'response', 'error') FROM stream_clean_events
    UNION ALL
    SELECT 'valid_tokens', tokens_used >= 0 FROM stream_clean_events
    UNION ALL
    SELECT 'valid_cost', cost_usd >= 0 FROM stream_clean_events
)
SELECT
    expectation, action, count(tested) AS rows_checked, count(*) FILTER (passed) AS passed_rows,
    count(*) FILTER (NOT passed) AS failed_rows, count(tested) - count(passed) AS null_rows
FROM rules
LEFT JOIN verdicts ON tested = expectation
GROUP BY expectation, action
