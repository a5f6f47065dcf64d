-- Each symbol's first-ranked rows of the price log.
WITH latest AS (
    FROM {{listings_history}}
    QUALIFY rank() OVER (PARTITION BY symbol ORDER BY timestamp DESC, price DESC, percent_change_24h DESC) = 1
)
SELECT id, symbol, slug, timestamp, price, percent_change_24h, count(*) OVER (PARTITION BY symbol) AS tied_rows
FROM latest
