-- The deviation of each symbol's counts over 1,344 and 2,688 rows.
SELECT id, symbol, timestamp,
       coalesce(stddev_samp(count) OVER (series ROWS 1343 PRECEDING), 0) AS std56,
       coalesce(stddev_samp(count) OVER (series ROWS 2687 PRECEDING), 0) AS std112
FROM {{clean_mentions}}
WHERE timestamp IS NOT NULL
WINDOW series AS (PARTITION BY symbol ORDER BY date NULLS LAST, id)
