-- The key and main number of every row of the five API tables, from the enclosing statement's stored_metrics.
WITH best_prices AS (
    SELECT symbol, max(price) AS price FROM {{listings_snapshot}} GROUP BY symbol
)
SELECT board AS serving_table, id AS row_key, symbol, if(board = 'volatile', rsd_7, sma1_dif) AS value,
       coalesce(price, 0) AS price
FROM {{boards_per_run}} LEFT JOIN best_prices USING (symbol)
UNION ALL
SELECT 'token_stats', id, symbol, count, NULL
FROM stored_metrics
WHERE symbol != 'NOT_A_SYMBOL' AND timestamp = (SELECT max(timestamp) FROM stored_metrics)
UNION ALL
SELECT 'tweet_trend', strftime(make_timestamp(epoch_us(date)), '%Y-%m-%d'), NULL, sum(count), NULL
FROM stored_metrics
WHERE symbol != 'NOT_A_SYMBOL' AND date IS NOT NULL
GROUP BY 2
