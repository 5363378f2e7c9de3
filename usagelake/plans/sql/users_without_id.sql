-- uses: stg_users
SELECT * FROM stg_users WHERE user_id IS NULL
