-- The cleaned rows that have a timestamp and a real ticker, with their hour and day numbers.
SELECT *, floor(timestamp / 3600)::BIGINT AS hour_no, floor(timestamp / 86400)::INT AS day_no
FROM {{cleaned_hours}}
WHERE timestamp IS NOT NULL AND symbol != 'NOT_A_SYMBOL'
