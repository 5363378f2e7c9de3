-- The mark before a run is the greatest updated_at of all earlier runs, since a greater one is always loaded.
-- uses: api_user_records, load_runs
WITH marks AS (
    SELECT
        *,
        (SELECT max(updated_at) FROM api_user_records WHERE fetched_at < run_start) AS mark,
        (SELECT max(updated_at) FROM api_user_records WHERE fetched_at < run_end) AS next_mark
    FROM load_runs
)
SELECT records.* EXCLUDE (fetched_at), load_run
FROM api_user_records AS records
JOIN marks ON fetched_at >= run_start AND fetched_at < run_end
WHERE (mark IS NULL OR updated_at > mark) AND (next_mark IS NOT NULL OR load_run = 3)
