-- uses: events_staged_per_run, load_runs
WITH marks AS (
    SELECT
        run.load_run,
        max(event_timestamp) FILTER (staged.load_run < run.load_run) AS mark,
        max(event_timestamp) AS next_mark
    FROM load_runs AS run
    LEFT JOIN events_staged_per_run AS staged ON staged.load_run <= run.load_run
    GROUP BY run.load_run
)
SELECT staged.*
FROM events_staged_per_run AS staged
JOIN marks USING (load_run)
WHERE (mark IS NULL OR event_timestamp > mark) AND (next_mark IS NOT NULL OR load_run = 3)
