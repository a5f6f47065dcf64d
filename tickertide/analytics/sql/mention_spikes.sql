-- The busy hours that lie more than four deviations above the symbol's past week.
SELECT symbol, to_timestamp(hour_no * 3600) AS hour_start, mentions,
       avg(mentions) OVER past_week AS baseline_mean,
       stddev_samp(mentions) OVER past_week AS baseline_sd,
       (mentions - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM {{hourly_mentions}}
WINDOW past_week AS (PARTITION BY symbol ORDER BY hour_no RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY mentions >= 100 AND count(*) OVER past_week >= 24
    AND min(mentions) OVER past_week < max(mentions) OVER past_week AND z_score > 4
