-- The stored rows, and four columns of every delivery.
SELECT id, timezone, timestamp, date, symbol, count, sentiment FROM mention_hours
UNION ALL BY NAME
SELECT symbol, count, timestamp, id FROM mention_deliveries
