-- The metrics of the enclosing statement's run_rows, each run computed from its own rows.
WITH framed AS (
    SELECT *,
           avg(count) OVER rows24 AS mean24,
           avg(count) OVER rows168 AS mean168,
           avg(count) OVER rows336 AS mean336,
           if(count(count) OVER rows48 >= 24, avg(count) OVER rows48, NULL) AS base48,
           if(count(count) OVER rows336 >= 168, avg(count) OVER rows336, NULL) AS base336,
           stddev_samp(count) OVER rows24 AS sd24,
           stddev_samp(count) OVER rows168 AS sd168,
           stddev_samp(count) OVER rows336 AS sd336,
           avg(sentiment) OVER rows24 AS tone24,
           avg(sentiment) OVER rows168 AS tone168
    FROM run_rows
    WINDOW series AS (PARTITION BY run, symbol ORDER BY date NULLS LAST, id),
           rows24 AS (series ROWS 23 PRECEDING),
           rows48 AS (series ROWS 47 PRECEDING),
           rows168 AS (series ROWS 167 PRECEDING),
           rows336 AS (series ROWS 335 PRECEDING)
)
SELECT id, timezone, timestamp, date, symbol,
       coalesce(count, 0) AS count,
       coalesce(mean24, 0) AS symbol_sma1,
       coalesce(base48, 0) AS symbol_sma1_previous,
       coalesce(mean168, 0) AS symbol_sma7,
       coalesce(base336, 0) AS symbol_sma7_previous,
       coalesce(mean336, 0) AS symbol_sma14,
       coalesce((mean24 - base48) / nullif(base48, 0), 0) AS sma1_dif,
       coalesce((mean168 - base336) / nullif(base336, 0), 0) AS sma7_dif,
       coalesce((count - mean336) / nullif(count, 0), 0) AS sma14_dif,
       coalesce(sentiment, 0) AS sentiment,
       coalesce(tone24, 0) AS sentiment_sma1,
       coalesce(tone168, 0) AS sentiment_sma7,
       coalesce(sd24 / nullif(mean24, 0), 0) AS rsd_1,
       coalesce(sd168 / nullif(mean168, 0), 0) AS rsd_7,
       coalesce(sd336 / nullif(mean336, 0), 0) AS rsd_14,
       run
FROM framed
