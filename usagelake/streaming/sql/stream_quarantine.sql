-- uses: parsed_records
SELECT
    topic, record_partition, record_offset, record_timestamp, record_value,
    CASE
        WHEN record_value IS NULL THEN 'null_value'
        WHEN event IS NULL THEN 'not_json'
        WHEN event_id IS NULL THEN 'no_event_id'
        WHEN tokens_used IS NULL AND (event ->> 'tokens_used') IS NOT NULL
            OR cost_usd IS NULL AND (event ->> 'cost_usd') IS NOT NULL
            OR latency_ms IS NULL AND (event ->> 'latency_ms') IS NOT NULL THEN 'wrong_type'
        WHEN event_timestamp IS NULL THEN 'bad_timestamp'
    END AS reason
FROM parsed_records
WHERE reason IS NOT NULL
