-- Daily candles from each coin's distinct quotes.
WITH quotes AS (
    SELECT DISTINCT ON (coin, last_updated_at) *
    FROM {{unpivot_quotes}}
    WHERE usd > 0 AND last_updated_at IS NOT NULL
    ORDER BY page_id, pos
), candles AS (
    SELECT coin, DATE '1970-01-01' + floor(last_updated_at / 86400)::INT AS day,
           arg_min(usd, last_updated_at) AS open_usd, max(usd) AS high_usd, min(usd) AS low_usd,
           arg_max(usd, last_updated_at) AS close_usd, count(*) AS quotes
    FROM quotes
    GROUP BY ALL
)
SELECT own.*, own.close_usd / previous.close_usd - 1 AS day_return
FROM candles own LEFT JOIN candles previous ON previous.coin = own.coin AND previous.day = own.day - 1
