-- Each symbol's daily mentions with its last price of that day.
WITH last_prices AS (
    SELECT symbol, make_timestamp(epoch_us(last_updated))::DATE AS day,
           last(price ORDER BY last_updated, price) AS price, max(last_updated) AS price_at
    FROM {{coin_listings}}
    WHERE price > 0
    GROUP BY ALL
)
FROM {{daily_mentions}} LEFT JOIN last_prices USING (symbol, day)
