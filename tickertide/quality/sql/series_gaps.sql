-- Each run of hours missing from a symbol's series, and how many of them had no rows at all.
WITH steps AS (
    SELECT symbol, hour_no, lead(hour_no) OVER (PARTITION BY symbol ORDER BY hour_no) AS next_no
    FROM {{hourly_mentions}}
), absences AS (
    SELECT symbol, hour_no, unnest(range(hour_no + 1, next_no)) AS absent_no FROM steps
), alive AS (
    SELECT DISTINCT floor(timestamp / 3600)::BIGINT AS alive_no FROM mention_hours
)
SELECT symbol, to_timestamp((hour_no + 1) * 3600) AS gap_start, count(*) AS missing_hours,
       count(*) - count(alive_no) AS outage_hours
FROM absences LEFT JOIN alive ON absent_no = alive_no
GROUP BY ALL
