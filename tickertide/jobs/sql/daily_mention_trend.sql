-- Mentions of valid symbols per UTC day of the date column.
SELECT to_timestamp(floor(epoch(date) / 86400) * 86400) AS date, sum(coalesce(count, 0)) AS tweets
FROM {{valid_mentions}}
WHERE date IS NOT NULL
GROUP BY ALL
