-- What each spelling becomes, and its volume.
SELECT raw_symbol, symbol,
       CASE WHEN token = raw_symbol THEN 'exact'
            WHEN token IS NOT NULL THEN 'prefix'
            WHEN symbol = 'NOT_A_SYMBOL' THEN 'rejected'
            ELSE 'short' END AS match_rule,
       count(*) AS row_count, sum(coalesce(count, 0)) AS mentions,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM {{cleaned_hours}}
WHERE raw_symbol IS NOT NULL
GROUP BY ALL
