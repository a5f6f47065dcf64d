-- Each mention row with its symbol's last listing.
WITH priced AS (
    SELECT DISTINCT ON (symbol, last_updated) symbol, price, percent_change_24h, last_updated
    FROM {{coin_listings}}
    ORDER BY price DESC, percent_change_24h DESC
)
SELECT id, timestamp, mentions.symbol, coalesce(price, 0) AS price,
       coalesce(percent_change_24h, 0) AS percent_change_24h, last_updated AS price_at
FROM {{valid_mentions}} mentions
ASOF LEFT JOIN priced ON priced.symbol = mentions.symbol AND to_timestamp(timestamp) >= last_updated
