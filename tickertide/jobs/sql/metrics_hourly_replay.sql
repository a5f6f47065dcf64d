-- Each id's metrics from the first hourly run after it landed.
WITH landed AS (
    SELECT *, ceil((epoch_us(landed_at) - 300e6) / 3600e6)::BIGINT * 3600 + 300 AS run_at FROM {{cleaned_hours}}
), run_rows AS (
    SELECT id, timezone, timestamp, date, symbol, count, sentiment, run
    FROM landed JOIN (SELECT DISTINCT symbol, run_at AS run FROM landed) USING (symbol)
    WHERE run_at <= run AND timestamp BETWEEN run - 1296000 AND run
)
SELECT * RENAME (run AS run_at)
FROM {{metrics_per_run}} SEMI JOIN (SELECT id, run_at AS run FROM landed) USING (id, run)
WHERE timestamp > run - 86400
