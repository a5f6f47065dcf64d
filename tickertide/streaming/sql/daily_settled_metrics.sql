-- Each id's metrics from the first day of landing at whose close it was recent enough.
WITH landed AS (
    SELECT *, floor(epoch(landed_at) / 86400) AS period FROM {{cleaned_hours}}
), runs AS (
    SELECT period AS run, max(max(timestamp)) OVER (ORDER BY period) AS run_end FROM landed GROUP BY period
), run_rows AS (
    FROM landed JOIN runs ON period <= run AND timestamp BETWEEN run_end - 1296000 AND run_end
)
SELECT * EXCLUDE (run, run_end)
FROM {{metrics_per_run}} JOIN runs USING (run)
WHERE timestamp > run_end - 86400
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run) = 1
