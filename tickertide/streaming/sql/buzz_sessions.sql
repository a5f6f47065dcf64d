-- Runs of a symbol's rows with a count of at least 100 that are at most an hour apart.
WITH stepped AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS pause
    FROM {{valid_mentions}}
    WHERE count >= 100
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY symbol ORDER BY timestamp) AS session_no FROM stepped
)
SELECT symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS row_count,
       sum(count) AS mentions, max(count) AS peak_count
FROM numbered
GROUP BY symbol, session_no
