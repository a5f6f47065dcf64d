-- One row per symbol and hour, with sentiment weighted by positive counts.
SELECT symbol, to_timestamp(hour_no * 3600) AS hour_start, count(*) AS row_count,
       count(DISTINCT raw_symbol) AS spellings, sum(coalesce(count, 0)) AS mentions,
       sum(count * sentiment) FILTER (count > 0) / sum(count) FILTER (count > 0 AND sentiment IS NOT NULL) AS sentiment
FROM {{valid_mentions}}
GROUP BY symbol, hour_no
