-- uses: stg_events, load_runs
SELECT stg_events.*, load_run
FROM stg_events
JOIN load_runs ON _ingest_timestamp >= run_start AND _ingest_timestamp < run_end
