-- The staged events with all their columns, their token split and their three surrogate keys.
-- uses: events_with_token_split, user_positions, dim_models
SELECT
    events.*, coalesce(strftime(event_date, '%Y%m%d')::INTEGER, -1) AS date_key,
    coalesce(model_key, -1) AS model_key, coalesce(user_key, -1) AS user_key
FROM events_with_token_split AS events
LEFT JOIN user_positions USING (user_id)
LEFT JOIN dim_models ON model = model_id AND events.provider = dim_models.provider
