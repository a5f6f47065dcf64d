-- One row per listing record. Only a JSON number casts to a double from its JSON text.
WITH records AS (
    SELECT page_id, load_at, page, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS item
    FROM {{listing_page_items}}
), quoted AS (
    SELECT *, item -> '$.quote.USD' AS usd FROM records
)
SELECT page_id, load_at, page, pos::INT AS pos, 'CMC' AS source,
       CASE WHEN json_type(item -> 'symbol') = 'VARCHAR' THEN item ->> 'symbol' END AS symbol,
       CASE WHEN json_type(item -> 'slug') = 'VARCHAR' THEN item ->> 'slug' END AS slug,
       try_cast((item -> 'max_supply')::TEXT AS DOUBLE) AS max_supply,
       try_cast((item -> 'circulating_supply')::TEXT AS DOUBLE) AS circulating_supply,
       try_cast((item -> 'total_supply')::TEXT AS DOUBLE) AS total_supply,
       try_cast((usd -> 'price')::TEXT AS DOUBLE) AS price,
       try_cast((usd -> 'volume_24h')::TEXT AS DOUBLE) AS volume_24h,
       try_cast((usd -> 'volume_change_24h')::TEXT AS DOUBLE) AS volume_change_24h,
       try_cast((usd -> 'percent_change_1h')::TEXT AS DOUBLE) AS percent_change_1h,
       try_cast((usd -> 'percent_change_24h')::TEXT AS DOUBLE) AS percent_change_24h,
       try_cast((usd -> 'percent_change_7d')::TEXT AS DOUBLE) AS percent_change_7d,
       try_cast((usd -> 'market_cap')::TEXT AS DOUBLE) AS market_cap,
       try_cast((usd -> 'market_cap_dominance')::TEXT AS DOUBLE) AS market_cap_dominance,
       try_cast((usd -> 'fully_diluted_market_cap')::TEXT AS DOUBLE) AS fully_diluted_market_cap,
       CASE WHEN regexp_matches(usd ->> 'last_updated', 'T.*(Z|[+-][0-9:]+)$')
            THEN try_cast(regexp_replace(usd ->> 'last_updated', '(T..:..)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
       END AS last_updated
FROM quoted
