-- The records of every landed API response that is a JSON array of objects.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
    FROM user_api_pages
),
listed AS (
    SELECT page_id, api_url, fetched_at, unnest(records) AS record
    FROM pages
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN records])
)
SELECT
    record ->> 'user_id' AS user_id, record ->> 'first_name' AS first_name,
    record ->> 'last_name' AS last_name, record ->> 'email' AS email, record ->> 'phone' AS phone,
    record ->> 'age' AS age, record ->> 'country' AS country, record ->> 'created_at' AS created_at,
    record ->> 'updated_at' AS updated_at, page_id, api_url AS _source_file, fetched_at
FROM listed
