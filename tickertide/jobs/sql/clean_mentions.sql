-- The cleaned mention log.
SELECT id, timezone, timestamp, date, symbol, count, sentiment FROM {{cleaned_hours}}
