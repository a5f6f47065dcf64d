-- Each indexed symbol with its activity and the coins whose last ticker it is.
WITH listed AS (
    SELECT symbol, count(*) AS holders, first(slug ORDER BY market_cap DESC, slug) AS largest_coin
    FROM (SELECT DISTINCT ON (slug) * FROM {{listings_per_load}} ORDER BY load_at DESC)
    GROUP BY symbol
)
SELECT symbol, sum(count) AS mentions, max(count) AS peak_count, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, coalesce(holders, 0) AS coins, largest_coin
FROM {{valid_mentions}} SEMI JOIN {{token_index}} USING (symbol) LEFT JOIN listed USING (symbol)
GROUP BY ALL
