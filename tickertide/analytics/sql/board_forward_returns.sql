-- Each board entry's last price, and its coin's first price at least a day later.
WITH priced AS (
    SELECT symbol, slug, price, epoch(last_updated) AS priced_at FROM {{coin_listings}} WHERE price > 0
), buys AS (
    SELECT DISTINCT ON (symbol, priced_at) * FROM priced ORDER BY price DESC, slug
), sells AS (
    SELECT slug, priced_at, max(price) AS price FROM priced GROUP BY ALL
)
SELECT timestamp, board, place, history.symbol, buys.slug, buys.price AS entry_price, sells.price AS exit_price,
       sells.price / buys.price - 1 AS forward_return
FROM {{board_history}} history
ASOF LEFT JOIN buys ON buys.symbol = history.symbol AND timestamp >= buys.priced_at
ASOF LEFT JOIN sells ON sells.slug = buys.slug AND timestamp + 86400 <= sells.priced_at
