-- uses: events_with_token_split, dim_models
WITH priced AS (
    SELECT
        events.*,
        (input_tokens * input_cost_per_1k + output_tokens * output_cost_per_1k)::DECIMAL(32, 8) * 0.001 AS price
    FROM events_with_token_split AS events
    JOIN dim_models ON model = model_id AND events.provider = dim_models.provider
    WHERE event_date IS NOT NULL
)
SELECT
    date_trunc('month', event_date)::DATE AS month_start, model, provider,
    count(*) AS total_events, count(price) AS priced_events,
    coalesce(sum(cost_usd) FILTER (price IS NOT NULL), 0)::DECIMAL(28, 6) AS recorded_usd,
    round(coalesce(sum(price), 0), 6)::DECIMAL(28, 6) AS list_usd,
    (recorded_usd - list_usd)::DECIMAL(28, 6) AS variance_usd
FROM priced
GROUP BY month_start, model, provider
