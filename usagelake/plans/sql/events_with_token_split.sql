-- The staged events with the whole numbers of input and output tokens that their payloads state.
-- uses: ranked_deliveries
WITH kept AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS details
    FROM ranked_deliveries
    WHERE delivery_rank = 1 AND is_valid
)
SELECT
    *,
    CASE WHEN json_type(details, '$.input_tokens') LIKE '%BIGINT'
        THEN TRY_CAST(details ->> 'input_tokens' AS BIGINT) END AS input_tokens,
    CASE WHEN json_type(details, '$.output_tokens') LIKE '%BIGINT'
        THEN TRY_CAST(details ->> 'output_tokens' AS BIGINT) END AS output_tokens
FROM kept
