-- The whole market per day, from each coin's last priced listing of that day.
WITH closes AS (
    SELECT slug, symbol, make_timestamp(epoch_us(last_updated))::DATE AS day, price, market_cap,
           coalesce(volume_24h, 0) AS volume_24h
    FROM {{coin_listings}}
    WHERE price > 0 AND market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY slug, day ORDER BY last_updated DESC, page_id, pos) = 1
), days AS (
    SELECT today.day, count(*) AS coins, sum(today.market_cap) AS market_cap, sum(today.volume_24h) AS volume_24h,
           count(*) FILTER (today.price > eve.price) AS risers, count(*) FILTER (today.price < eve.price) AS fallers,
           coalesce(sum(today.price / eve.price * eve.market_cap) / sum(eve.market_cap), 1) AS growth
    FROM closes AS today LEFT JOIN closes AS eve ON eve.slug = today.slug AND eve.day = today.day - 1
    GROUP BY today.day
), attention AS (
    SELECT day, sum(mentions) AS mentions FROM {{daily_mentions}} SEMI JOIN closes USING (symbol, day) GROUP BY day
)
SELECT days.*, 100 * product(growth) OVER (ORDER BY day) AS index_level, coalesce(mentions, 0) AS mentions
FROM days LEFT JOIN attention USING (day)
