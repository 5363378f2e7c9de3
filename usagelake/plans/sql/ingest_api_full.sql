-- uses: api_user_records
SELECT * EXCLUDE (fetched_at) FROM api_user_records
