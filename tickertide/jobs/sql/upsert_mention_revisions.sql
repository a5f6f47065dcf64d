-- The stored rows after the last delivery of each id has replaced or joined them.
WITH stored AS (
    SELECT id, timezone, timestamp, date, symbol, count, sentiment FROM mention_hours
), delivered AS (
    SELECT id, timezone, timestamp, date, symbol, count, sentiment
    FROM mention_deliveries
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC) = 1
), changed AS (
    FROM delivered EXCEPT FROM stored
)
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN changed USING (id)
