-- The three boards with their prices.
WITH best_prices AS (
    SELECT DISTINCT ON (symbol) symbol, price, percent_change_24h
    FROM {{listings_snapshot}}
    ORDER BY price DESC, percent_change_24h DESC
)
SELECT board, place, id, timestamp, date, symbol, count, symbol_sma1, sma1_dif, symbol_sma7, sma7_dif,
       sentiment, rsd_1, rsd_7, coalesce(price, 0) AS price, coalesce(percent_change_24h, 0) AS percent_change_24h
FROM {{boards_wide}} LEFT JOIN best_prices USING (symbol)
