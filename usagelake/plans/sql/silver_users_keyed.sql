-- uses: stg_users, user_positions
SELECT
    user_id, user_key, first_name, last_name, email, sha256(email) AS email_hash, phone, age, country,
    timezone('UTC', created_at)::DATE AS signup_date, _ingest_timestamp
FROM stg_users
JOIN user_positions USING (user_id)
WHERE email IS NOT NULL
QUALIFY user_id = min(user_id) OVER (PARTITION BY email)
