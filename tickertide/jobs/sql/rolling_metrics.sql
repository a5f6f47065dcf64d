-- The metrics of the last day, from the last 15 days.
WITH run_rows AS (
    SELECT *, max(timestamp) OVER () AS run FROM {{clean_mentions}} QUALIFY timestamp >= run - 1296000
)
SELECT * EXCLUDE (run) FROM {{metrics_per_run}} WHERE timestamp > run - 86400
