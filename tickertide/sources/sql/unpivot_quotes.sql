-- One row per quote entry. Only a JSON number casts to a double from its JSON text.
WITH entries AS (
    SELECT page_id, load_at, page, fetched_at,
           generate_subscripts(items, 1) - 1 AS pos, unnest(coins) AS coin, unnest(items) AS item
    FROM {{quote_page_items}}
)
SELECT page_id, load_at, page, fetched_at, pos::INT AS pos, coin,
       try_cast((item -> 'usd')::TEXT AS DOUBLE) AS usd,
       try_cast((item -> 'usd_24h_change')::TEXT AS DOUBLE) AS usd_24h_change,
       try_cast((item -> 'usd_market_cap')::TEXT AS DOUBLE) AS usd_market_cap,
       try_cast((item -> 'usd_24h_vol')::TEXT AS DOUBLE) AS usd_24h_vol,
       try_cast(trunc(try_cast((item -> 'last_updated_at')::TEXT AS DOUBLE)) AS BIGINT) AS last_updated_at
FROM entries
