-- The metrics of every row from one run over all history.
WITH run_rows AS (SELECT *, 0 AS run FROM {{clean_mentions}} WHERE timestamp IS NOT NULL)
SELECT * EXCLUDE (run) FROM {{metrics_per_run}}
