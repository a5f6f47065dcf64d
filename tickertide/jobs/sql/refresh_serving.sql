-- The rows of the five API tables after a backfill.
WITH stored_metrics AS (SELECT *, 0 AS run FROM {{backfill_metrics}})
FROM {{serving_overview}}
