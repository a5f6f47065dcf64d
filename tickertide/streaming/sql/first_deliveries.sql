-- The first delivery of each id, cleaned.
WITH raw_rows AS (
    SELECT DISTINCT ON (id) * FROM mention_deliveries WHERE id IS NOT NULL ORDER BY delivery_id
)
SELECT id, timezone, timestamp, date, symbol, count, sentiment FROM {{cleaned_raw_rows}}
