-- The last price of each feed per coin and hour.
WITH listed AS (
    SELECT slug AS coin, floor(epoch(last_updated) / 3600)::BIGINT AS hour_no,
           last(price ORDER BY last_updated, price) AS listing_price
    FROM {{coin_listings}}
    WHERE price > 0
    GROUP BY ALL
)
SELECT coin, to_timestamp(hour_no * 3600) AS hour_start, listing_price, close_usd AS quote_price,
       close_usd / listing_price AS ratio, ratio < 0.95 OR ratio > 1.05 AS disagrees
FROM listed JOIN {{hourly_closes}} USING (coin, hour_no)
