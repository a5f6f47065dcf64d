-- The usable listing records with their ids, their update minutes and zeros for missing numbers.
SELECT 'CMC-' || symbol || '-' || strftime(make_timestamp(epoch_us(last_updated)), '%Y-%m-%dT%H:%M.%fZ') AS id,
       source, symbol, slug,
       coalesce(COLUMNS('supply|price|volume|percent|market_cap'), 0),
       last_updated,
       floor(epoch(last_updated) / 60)::BIGINT * 60 AS timestamp,
       load_at, page_id, pos
FROM {{flatten_listings}}
WHERE symbol IS NOT NULL AND last_updated IS NOT NULL
