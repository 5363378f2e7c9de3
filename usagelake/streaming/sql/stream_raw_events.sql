-- uses: parsed_records
SELECT raw_value, record_timestamp AS event_timestamp FROM parsed_records WHERE topic = 'user-events'
