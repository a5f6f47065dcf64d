-- Each listed symbol's daily shares of mentions and of market value.
WITH caps AS (
    SELECT symbol, make_timestamp(epoch_us(last_updated))::DATE AS day, max(market_cap) AS market_cap
    FROM {{coin_listings}}
    GROUP BY ALL
)
SELECT day, symbol, mentions, market_cap,
       mentions / sum(mentions) OVER (PARTITION BY day) AS mention_share,
       market_cap / sum(market_cap) OVER (PARTITION BY day) AS cap_share,
       mention_share / cap_share AS hype
FROM {{daily_mentions}} JOIN caps USING (symbol, day)
WHERE mentions > 0 AND market_cap > 0
