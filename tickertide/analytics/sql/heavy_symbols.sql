-- The raw spellings with at least a thousandth of a day's mentions.
SELECT DATE '1970-01-01' + floor(timestamp / 86400)::INT AS day, symbol AS raw_symbol, sum(count) AS mentions,
       sum(sum(count)) OVER (PARTITION BY day) AS day_mentions
FROM mention_hours
WHERE timestamp IS NOT NULL AND symbol IS NOT NULL AND isfinite(count) AND count > 0
GROUP BY day, symbol
QUALIFY mentions * 1000 >= day_mentions
