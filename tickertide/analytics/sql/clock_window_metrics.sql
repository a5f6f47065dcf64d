-- Growth and volatility over clock hours.
WITH framed AS (
    SELECT *, avg(mentions) OVER (series ROWS 23 PRECEDING) AS mean_24h,
           stddev_samp(mentions) OVER past_week / nullif(avg(mentions) OVER past_week, 0) AS rsd
    FROM {{clock_hours}}
    WINDOW series AS (PARTITION BY symbol ORDER BY hour_no), past_week AS (series ROWS 167 PRECEDING)
)
SELECT symbol, to_timestamp(hour_no * 3600) AS hour_start, mentions, mean_24h,
       lag(mean_24h, 24) OVER (PARTITION BY symbol ORDER BY hour_no) AS previous_24h,
       mean_24h / nullif(previous_24h, 0) - 1 AS growth,
       coalesce(rsd, 0) AS rsd_168h
FROM framed
