-- The first quote of each coin and hour.
WITH filed AS (
    SELECT *, floor(if(epoch(fetched_at) % 3600 >= 44 * 60, epoch(fetched_at), last_updated_at) / 3600)::BIGINT * 3600
              AS filed_at
    FROM {{unpivot_quotes}}
)
SELECT filed_at || '-' || coin AS id, coin AS symbol, filed_at AS last_updated_at,
       coalesce(usd, 0) AS usd,
       coalesce(usd_24h_change, 0) AS usd_24h_change,
       try_cast(trunc(coalesce(usd_market_cap, 0)) AS BIGINT) AS usd_market_cap,
       try_cast(trunc(coalesce(usd_24h_vol, 0)) AS BIGINT) AS usd_24h_vol
FROM filed
WHERE filed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filed_at, coin ORDER BY page_id, pos) = 1
