-- uses: ranked_user_versions
WITH snapshots AS (
    SELECT *, row(first_name, last_name, email, phone, age, country) AS profile
    FROM ranked_user_versions
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY version_rank = min(version_rank) OVER (PARTITION BY user_id, changed_at)
),
changes AS (
    SELECT *
    FROM snapshots
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY changed_at)
)
SELECT
    user_id, (row_number() OVER in_time)::INTEGER AS version_no,
    first_name, last_name, email, phone, age, country,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY changed_at)
