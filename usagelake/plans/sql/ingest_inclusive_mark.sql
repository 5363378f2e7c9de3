-- The mark before a run is the greatest period delivered until then. The key holds the time of delivery, so a run can
-- only add its own deliveries, unless it finds no mark and replaces the table with everything so far.
WITH runs AS (
    SELECT load_run, run_start::TIMESTAMPTZ AS run_start, run_end::TIMESTAMPTZ AS run_end
    FROM (
        VALUES
            (1, '-infinity', '2024-02-02 00:00:00+00'),
            (2, '2024-02-02 00:00:00+00', '2024-03-02 00:00:00+00'),
            (3, '2024-03-02 00:00:00+00', 'infinity')
    ) AS runs (load_run, run_start, run_end)
),
marks AS (
    SELECT *, (SELECT max(billing_period_start) FROM raw_billing WHERE _ingest_timestamp < run_start) AS mark FROM runs
)
SELECT raw_billing.*, load_run
FROM raw_billing
JOIN marks ON _ingest_timestamp < run_end
WHERE load_run = (SELECT max(load_run) FROM marks WHERE mark IS NULL)
    OR (_ingest_timestamp >= run_start AND billing_period_start >= mark)
