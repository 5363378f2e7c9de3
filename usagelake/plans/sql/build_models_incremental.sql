-- A run that finds no mark replaces the events, so the table after a run holds what was written from then on.
-- uses: events_staged_per_run, ranked_user_versions, load_runs
WITH marks AS (
    SELECT
        run.load_run,
        max(event_timestamp) AS mark,
        max(run.load_run) FILTER (mark IS NULL) OVER (ORDER BY run.load_run) AS replaced_in
    FROM load_runs AS run
    LEFT JOIN events_staged_per_run AS staged ON staged.load_run < run.load_run
    GROUP BY run.load_run
),
written AS (
    SELECT staged.*
    FROM events_staged_per_run AS staged
    JOIN marks USING (load_run)
    WHERE mark IS NULL OR event_timestamp > mark
),
stored_events AS (
    SELECT marks.load_run, written.* EXCLUDE (load_run)
    FROM marks
    JOIN written ON written.load_run BETWEEN replaced_in AND marks.load_run
),
stored_users AS (
    SELECT load_run, user_id, email
    FROM ranked_user_versions
    JOIN load_runs ON _ingest_timestamp < run_end
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY load_run, user_id)
),
node_rows AS (
    SELECT load_run, 'stg_events' AS node, 1 AS events, tokens_used AS tokens, cost_usd AS cost FROM stored_events
    UNION ALL
    SELECT load_run, 'stg_users', NULL, NULL, NULL FROM stored_users
    UNION ALL
    SELECT load_run, 'daily_metrics_requests', count(*), sum(tokens_used), sum(cost_usd)
    FROM stored_events
    WHERE event_type = 'request'
    GROUP BY load_run, event_date, tenant_id, model, provider
    UNION ALL
    SELECT load_run, 'dim_users', count(DISTINCT event_id), sum(tokens_used), sum(cost_usd)
    FROM stored_users
    LEFT JOIN stored_events USING (load_run, user_id)
    GROUP BY load_run, user_id
    UNION ALL
    SELECT load_run, 'test_unique_email', NULL, NULL, NULL
    FROM stored_users
    GROUP BY load_run, email
    HAVING count(email) > 1
    UNION ALL
    SELECT load_run, 'test_not_null_user_id', NULL, NULL, NULL FROM stored_users WHERE user_id IS NULL
),
nodes AS (
    SELECT
        load_run,
        unnest([
            'stg_events', 'stg_users', 'daily_metrics_requests', 'dim_users', 'test_unique_email',
            'test_not_null_user_id'
        ]) AS node,
        unnest([0, NULL, 0, 0, NULL, NULL]) AS no_total
    FROM load_runs
)
SELECT
    load_run, node, count(node_rows.node) AS row_count,
    CASE WHEN node NOT LIKE 'test%' THEN 'success' WHEN row_count = 0 THEN 'pass' ELSE 'fail' END AS status,
    coalesce(sum(events), no_total)::BIGINT AS total_events,
    coalesce(sum(tokens), no_total)::BIGINT AS total_tokens,
    coalesce(sum(cost), no_total)::DECIMAL(28, 6) AS total_cost
FROM nodes
LEFT JOIN node_rows USING (load_run, node)
GROUP BY load_run, node, no_total
