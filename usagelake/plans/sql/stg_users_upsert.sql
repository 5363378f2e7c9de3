-- uses: ranked_user_versions, load_runs
SELECT
    versions.* EXCLUDE (changed_at, version_rank),
    min(load_run) OVER (PARTITION BY user_id) AS inserted_run,
    load_run AS updated_run
FROM ranked_user_versions AS versions
JOIN load_runs ON _ingest_timestamp >= run_start AND _ingest_timestamp < run_end
QUALIFY version_rank = 1
