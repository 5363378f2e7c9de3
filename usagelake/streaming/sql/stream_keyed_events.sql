-- uses: parsed_records, user_positions, dim_models
SELECT
    topic, record_partition, record_offset, event_id,
    coalesce(strftime(event_date, '%Y%m%d')::INTEGER, -1) AS date_key,
    coalesce(user_key, -1) AS user_key, coalesce(model_key, -1) AS model_key,
    event_type, tokens_used, cost_usd, latency_ms
FROM parsed_records AS records
LEFT JOIN user_positions USING (user_id)
LEFT JOIN dim_models ON model = model_id AND records.provider = dim_models.provider
WHERE event_type IN ('request', 'response', 'error')
