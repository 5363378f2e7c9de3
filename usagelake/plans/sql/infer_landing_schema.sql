-- uses: call_lines
WITH fields AS (
    SELECT landed_at, unnest(json_keys(call)) AS field_name, unnest(json_extract(call, '$.*')) AS value
    FROM call_lines
),
kinds AS (
    SELECT field_name, landed_at, CASE json_type(value)
        WHEN 'BIGINT' THEN 'long'
        WHEN 'UBIGINT' THEN if(TRY_CAST(value::VARCHAR AS BIGINT) IS NULL, 'double', 'long')
        WHEN 'DOUBLE' THEN 'double'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'struct'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
    END AS kind
    FROM fields
)
SELECT
    field_name,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(kind) AS value_lines,
    min(landed_at) FILTER (kind IS NOT NULL) AS first_landed,
    max(landed_at) FILTER (kind IS NOT NULL) AS last_landed
FROM kinds
GROUP BY field_name
