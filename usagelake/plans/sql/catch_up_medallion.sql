-- Catching up ends with the tables of a full run.
-- uses: run_daily_medallion
SELECT * FROM run_daily_medallion
