-- The connected groups of coins that ever shared a ticker.
WITH RECURSIVE carried AS (
    SELECT DISTINCT slug, symbol FROM {{coin_listings}}
), reach AS (
    SELECT slug AS origin, slug FROM carried
    UNION
    SELECT origin, other.slug FROM reach JOIN carried USING (slug) JOIN carried other USING (symbol)
)
SELECT origin AS slug, min(reach.slug) AS group_slug, count(DISTINCT reach.slug) AS group_coins,
       count(DISTINCT symbol) AS group_tickers
FROM reach JOIN carried USING (slug)
GROUP BY origin
