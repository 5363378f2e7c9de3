-- uses: tidied_users
SELECT DISTINCT ON (email) *
FROM tidied_users
ORDER BY
    email, updated_at DESC NULLS LAST, created_at DESC NULLS LAST, _ingest_timestamp DESC,
    user_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC,
    age DESC NULLS LAST, country DESC NULLS LAST
