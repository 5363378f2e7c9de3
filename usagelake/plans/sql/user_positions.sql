-- The surrogate key of every user.
SELECT user_id, row_number() OVER (ORDER BY user_id NULLS FIRST) AS user_key FROM raw_users GROUP BY user_id
