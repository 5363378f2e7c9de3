-- The periods of delivery that the runs cover under the default cutoffs.
SELECT load_run, run_start::TIMESTAMPTZ AS run_start, run_end::TIMESTAMPTZ AS run_end
FROM (
    VALUES
        (1, '-infinity', '2024-02-01 00:00:00+00'),
        (2, '2024-02-01 00:00:00+00', '2024-03-01 00:00:00+00'),
        (3, '2024-03-01 00:00:00+00', 'infinity')
) AS runs (load_run, run_start, run_end)
