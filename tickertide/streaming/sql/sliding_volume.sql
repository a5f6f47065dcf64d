-- Each symbol's volume in the 24-hour windows that start at every hour.
SELECT symbol, to_timestamp((hour_no - hours_back) * 3600) AS window_start, count(*) AS row_count,
       sum(coalesce(count, 0)) AS mentions, max(coalesce(count, 0)) AS peak_count
FROM (SELECT symbol, hour_no, count, unnest(range(24)) AS hours_back FROM {{valid_mentions}})
GROUP BY ALL
