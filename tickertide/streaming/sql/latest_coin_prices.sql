-- Each coin's newest listing.
SELECT DISTINCT ON (slug) slug, symbol, price, percent_change_24h, market_cap, last_updated, page_id
FROM {{coin_listings}}
ORDER BY last_updated DESC, page_id DESC, pos DESC
