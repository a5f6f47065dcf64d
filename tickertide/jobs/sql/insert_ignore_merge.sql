-- The stored rows, and the first delivery of each id that is not among them.
SELECT id, timezone, timestamp, date, symbol, count, sentiment, NULL::BIGINT AS delivery_id
FROM mention_hours
UNION ALL
SELECT id, timezone, timestamp, date, symbol, count, sentiment, delivery_id
FROM mention_deliveries ANTI JOIN mention_hours USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id) = 1
