-- Each hourly return of a listed coin beside its symbol's change in attention at every lag.
WITH closes AS (
    FROM {{hourly_closes}}
), levels AS (
    SELECT symbol, hour_no, ln(1 + greatest(mentions, 0)) AS attention FROM {{hourly_mentions}}
), returns AS (
    SELECT own.coin, symbol, own.hour_no, ln(own.close_usd / previous.close_usd) AS log_return
    FROM closes own
    JOIN closes previous ON previous.coin = own.coin AND previous.hour_no = own.hour_no - 1
    JOIN {{ticker_periods}} ON slug = own.coin AND valid_to IS NULL
    QUALIFY count(*) OVER (PARTITION BY own.coin) >= 24
)
SELECT lags.*, coalesce(later.attention, 0) - coalesce(earlier.attention, 0) AS change
FROM (SELECT *, unnest(range(-6, 7))::INT AS lag_hours FROM returns) lags
LEFT JOIN levels later ON later.symbol = lags.symbol AND later.hour_no = lags.hour_no - lag_hours
LEFT JOIN levels earlier ON earlier.symbol = lags.symbol AND earlier.hour_no = lags.hour_no - lag_hours - 1
