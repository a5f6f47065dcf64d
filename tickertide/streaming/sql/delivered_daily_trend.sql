-- Rows and mentions per day, each delivered id counted once.
SELECT to_timestamp(floor(epoch(date) / 86400) * 86400) AS date, count(*) AS row_count,
       sum(coalesce(count, 0)) AS tweets
FROM {{first_deliveries}}
WHERE symbol != 'NOT_A_SYMBOL' AND timestamp IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
