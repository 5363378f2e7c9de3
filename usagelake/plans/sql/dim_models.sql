WITH latest AS (
    SELECT DISTINCT ON (model_id, provider) * EXCLUDE (listed_at)
    FROM model_catalog
    WHERE model_id IS NOT NULL AND model_name IS NOT NULL AND provider IS NOT NULL
    ORDER BY
        model_id, provider, listed_at DESC NULLS LAST, model_name DESC, model_family DESC NULLS LAST,
        context_window DESC NULLS LAST, input_cost_per_1k DESC NULLS LAST,
        output_cost_per_1k DESC NULLS LAST, is_active DESC NULLS LAST
)
SELECT row_number() OVER (ORDER BY model_id, provider) AS model_key, * FROM latest
