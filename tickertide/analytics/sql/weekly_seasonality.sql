-- Each symbol's mean mentions per hour of the week.
WITH hours AS (
    SELECT *, make_timestamp(hour_no * 3600000000) AS clock, avg(mentions) OVER (PARTITION BY symbol) AS overall
    FROM {{clock_hours}}
)
SELECT symbol, isodow(clock)::INT AS weekday, hour(clock)::INT AS hour_of_day, count(*) AS span_hours,
       avg(mentions) AS mean_mentions, avg(mentions) / nullif(max(overall), 0) AS lift
FROM hours
GROUP BY ALL
HAVING bool_or(has_rows)
