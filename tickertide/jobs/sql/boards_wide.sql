-- The three boards with all metric columns.
WITH stored_metrics AS (SELECT *, 0 AS run FROM {{rolling_metrics}})
SELECT * EXCLUDE (run) FROM {{boards_per_run}}
