-- The correlation of returns with changes in attention, per coin and lag.
SELECT coin, symbol, lag_hours, count(*) AS pairs,
       CASE WHEN min(change) < max(change) AND min(log_return) < max(log_return)
            THEN corr(log_return, change) END AS correlation
FROM {{lagged_attention}}
GROUP BY ALL
