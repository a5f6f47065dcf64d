-- The smoothed level, as the decayed sum of all of a symbol's hours so far.
WITH hours AS (
    SELECT *, if(hour_no = min(hour_no) OVER (PARTITION BY symbol), 1, 0.08) AS weight FROM {{hourly_mentions}}
)
SELECT symbol, to_timestamp(own.hour_no * 3600) AS hour_start, own.mentions,
       sum(past.weight * past.mentions * pow(0.92, own.hour_no - past.hour_no)) AS smoothed
FROM hours own JOIN hours past USING (symbol)
WHERE past.hour_no <= own.hour_no
GROUP BY ALL
