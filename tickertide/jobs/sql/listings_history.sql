-- The first record of each listing id.
SELECT * EXCLUDE (load_at, page_id, pos)
FROM {{keyed_listings}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, pos) = 1
