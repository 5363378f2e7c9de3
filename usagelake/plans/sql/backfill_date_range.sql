-- uses: events_staged_per_run
SELECT * EXCLUDE (load_run), (event_date BETWEEN '2024-02-15' AND '2024-02-29') IS TRUE AS backfilled
FROM events_staged_per_run
WHERE load_run = if(backfilled, 3, 2)
