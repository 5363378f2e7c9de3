-- uses: tidied_users
WITH checked AS (
    SELECT *, count(email) OVER (PARTITION BY email) AS copies FROM tidied_users
),
outcomes (expectation_type, column_name, element_count, known, unexpected_count) AS (
    SELECT 'not_null', 'user_id', count(*), count(user_id), count(*) - count(user_id) FROM checked
    UNION ALL
    SELECT 'not_null', 'email', count(*), count(email), count(*) - count(email) FROM checked
    UNION ALL
    SELECT 'unique', 'email', count(*), count(email), count(*) FILTER (copies > 1) FROM checked
    UNION ALL
    SELECT 'regex', 'email', count(*), count(email),
        count(*) FILTER (NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+'))
    FROM checked
    UNION ALL
    SELECT 'range', 'age', count(*), count(age), count(*) FILTER (age < 0 OR age > 120) FROM checked
)
SELECT
    expectation_type, column_name, element_count, element_count - known AS null_count, unexpected_count,
    unexpected_count = 0 AS success
FROM outcomes
