-- The usable listing records that name a coin.
FROM {{keyed_listings}} WHERE slug IS NOT NULL
