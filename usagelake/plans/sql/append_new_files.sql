-- uses: load_runs
SELECT
    _source_file, min(load_run) AS load_run, count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_events,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM raw_events
JOIN load_runs ON _ingest_timestamp >= run_start AND _ingest_timestamp < run_end
GROUP BY _source_file
