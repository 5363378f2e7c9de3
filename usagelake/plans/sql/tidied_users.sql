-- Every delivered user row after the cleaning rules that change values.
SELECT
    user_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email, coalesce(phone, '') AS phone,
    CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(age AS INTEGER) END AS age,
    country, created_at, updated_at, _ingest_timestamp
FROM raw_users
