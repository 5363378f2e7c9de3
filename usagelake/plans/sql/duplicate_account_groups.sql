WITH RECURSIVE emails AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address
    FROM raw_users
    WHERE user_id IS NOT NULL AND regexp_matches(address, '^[^@]+@[^@]+\.[^@]+')
),
reachable (user_id, other) AS (
    SELECT user_id, user_id FROM raw_users WHERE user_id IS NOT NULL
    UNION
    SELECT reachable.user_id, theirs.user_id
    FROM reachable
    JOIN emails AS ours ON ours.user_id = reachable.other
    JOIN emails AS theirs USING (address)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
