-- Every delivered user row, normalised, with its rank from 1 for the newest version.
WITH ranked AS (
    SELECT
        *,
        coalesce(updated_at, created_at) AS changed_at,
        row_number() OVER (
            PARTITION BY user_id
            ORDER BY
                coalesce(updated_at, created_at) DESC NULLS LAST, _ingest_timestamp DESC,
                first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                phone DESC NULLS LAST, age DESC NULLS LAST, country DESC NULLS LAST,
                created_at DESC NULLS LAST, updated_at DESC NULLS LAST
        ) AS version_rank
    FROM raw_users
)
SELECT
    user_id,
    array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(trim(first_name, ' ')), ' ')], ' ')
        AS first_name,
    array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(trim(last_name, ' ')), ' ')], ' ')
        AS last_name,
    lower(trim(email, ' ')) AS email,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
    CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(age AS INTEGER) END AS age,
    array_to_string([upper(word[1]) || word[2:] FOR word IN split(lower(trim(country, ' ')), ' ')], ' ')
        AS country,
    created_at, updated_at, _ingest_timestamp, changed_at, version_rank
FROM ranked
