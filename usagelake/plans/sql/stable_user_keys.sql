-- uses: load_runs
SELECT user_id, row_number() OVER (ORDER BY min(load_run), user_id) AS user_key, min(load_run) AS assigned_run
FROM raw_users
JOIN load_runs ON _ingest_timestamp >= run_start AND _ingest_timestamp < run_end
WHERE user_id IS NOT NULL
GROUP BY user_id
