-- Mentions per symbol and day.
SELECT symbol, DATE '1970-01-01' + day_no AS day, sum(coalesce(count, 0)) AS mentions
FROM {{valid_mentions}}
GROUP BY ALL
