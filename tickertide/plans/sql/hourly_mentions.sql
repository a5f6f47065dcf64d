-- Mentions per symbol and hour.
SELECT symbol, hour_no, sum(coalesce(count, 0)) AS mentions FROM {{valid_mentions}} GROUP BY ALL
