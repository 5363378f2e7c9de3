-- uses: call_lines, load_runs
SELECT
    file_path, line_no, load_run, call ->> 'call_id' AS call_id, call ->> 'user_id' AS user_id,
    call ->> 'api_version' AS api_version, call ->> 'region' AS region,
    (call ->> 'cached')::BOOLEAN AS cached, (call ->> 'queue_ms')::DOUBLE AS queue_ms
FROM call_lines
JOIN load_runs ON landed_at >= run_start AND landed_at < run_end
WHERE call IS NOT NULL
