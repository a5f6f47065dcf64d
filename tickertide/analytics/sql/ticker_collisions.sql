-- The largest and the dearest coin of each ticker that several coins share in a load.
SELECT load_at, symbol, count(*) AS coins,
       first(slug ORDER BY market_cap DESC, page_id, pos) AS largest_slug,
       first(price ORDER BY market_cap DESC, page_id, pos) AS largest_price,
       first(slug ORDER BY price DESC, page_id, pos) AS dearest_slug,
       max(price) AS dearest_price,
       largest_slug != dearest_slug AS mismatch
FROM {{listings_per_load}}
GROUP BY load_at, symbol
HAVING count(*) > 1
