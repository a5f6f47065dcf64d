-- Each coin's first listing in each load.
FROM {{coin_listings}}
QUALIFY row_number() OVER (PARTITION BY load_at, slug ORDER BY page_id, pos) = 1
