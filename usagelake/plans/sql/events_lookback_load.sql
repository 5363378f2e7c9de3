-- uses: events_staged_per_run
WITH first_mark AS (
    SELECT max(event_timestamp) - INTERVAL 168 HOUR FROM events_staged_per_run WHERE load_run = 1
),
after_second AS (
    SELECT *
    FROM events_staged_per_run
    WHERE load_run = 1 OR load_run = 2 AND ((FROM first_mark) IS NULL OR event_timestamp > (FROM first_mark))
    QUALIFY load_run = max(load_run) OVER (PARTITION BY event_id)
),
second_mark AS (
    SELECT max(event_timestamp) - INTERVAL 168 HOUR FROM after_second
),
offered AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT *
    FROM events_staged_per_run
    WHERE load_run = 3 AND ((FROM second_mark) IS NULL OR event_timestamp > (FROM second_mark))
)
SELECT * FROM offered QUALIFY load_run = max(load_run) OVER (PARTITION BY event_id)
