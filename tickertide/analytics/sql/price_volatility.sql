-- Rolling statistics of each coin's hourly closes.
SELECT coin, to_timestamp(hour_no * 3600) AS hour_start, close_usd,
       avg(close_usd) OVER rows24 AS sma1,
       coalesce(stddev_samp(close_usd) OVER rows24, 0) / avg(close_usd) OVER rows24 AS rsd_1,
       coalesce(stddev_samp(close_usd) OVER rows168, 0) / avg(close_usd) OVER rows168 AS rsd_7,
       1 - close_usd / max(close_usd) OVER series AS drawdown
FROM {{hourly_closes}}
WINDOW series AS (PARTITION BY coin ORDER BY hour_no),
       rows24 AS (series ROWS 23 PRECEDING),
       rows168 AS (series ROWS 167 PRECEDING)
