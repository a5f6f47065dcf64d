-- Each id's metrics from the first 15-day slice that emits it.
WITH bounds AS (
    SELECT min(timestamp) AS oldest, max(timestamp) AS newest FROM mention_hours
), slices AS (
    SELECT run, least(run + 1296000, newest) AS run_end
    FROM (SELECT unnest(generate_series(oldest, newest, 86400)) AS run, newest FROM bounds)
), run_rows AS (
    FROM {{clean_mentions}} JOIN slices ON timestamp BETWEEN run AND run_end
)
SELECT * EXCLUDE (run, run_end)
FROM {{metrics_per_run}} JOIN slices USING (run)
WHERE timestamp > run_end - 86400
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run) = 1
