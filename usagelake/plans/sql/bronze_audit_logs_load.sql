-- uses: load_runs
SELECT logs.*, timezone('UTC', log_timestamp)::DATE AS log_date, load_run
FROM raw_audit_logs AS logs
JOIN load_runs ON _ingest_timestamp >= run_start AND _ingest_timestamp < run_end
