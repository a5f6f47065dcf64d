-- The two-regressor fit per coin, by fitting one regressor and then what it leaves of the other.
WITH points AS (
    SELECT coin, symbol, hour_no, log_return AS y,
           max(change) FILTER (lag_hours = 1) AS a, max(change) FILTER (lag_hours = 2) AS b
    FROM {{lagged_attention}}
    GROUP BY ALL
), remainders AS (
    SELECT *, b - a * covar_pop(a, b) OVER own / nullif(var_pop(a) OVER own, 0) AS rest
    FROM points
    WINDOW own AS (PARTITION BY coin)
), slopes AS (
    SELECT coin,
           CASE WHEN var_pop(rest) > 1e-12 * var_pop(b) THEN regr_slope(y, rest) END AS beta_2,
           regr_slope(y, a) - beta_2 * regr_slope(b, a) AS beta_1
    FROM remainders
    GROUP BY coin
)
SELECT coin, symbol, count(*) AS pairs, avg(y - beta_1 * a - beta_2 * b) AS intercept, beta_1, beta_2,
       stddev_pop(y - beta_1 * a - beta_2 * b) AS rmse
FROM points JOIN slopes USING (coin)
GROUP BY coin, symbol, beta_1, beta_2
