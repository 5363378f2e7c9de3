-- uses: fact_daily_usage, dim_date, dim_models, dim_users
SELECT
    year, month, model_family, tier, sum(fact.total_requests)::BIGINT AS total_requests,
    sum(if(is_weekend, fact.total_requests, 0))::BIGINT AS weekend_requests,
    sum(total_tokens)::BIGINT AS total_tokens, sum(total_cost_usd)::DECIMAL(28, 6) AS total_cost_usd,
    count(DISTINCT user_key) FILTER (user_key <> -1) AS known_users
FROM fact_daily_usage AS fact
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_models USING (model_key)
LEFT JOIN dim_users USING (user_key)
GROUP BY year, month, model_family, tier
