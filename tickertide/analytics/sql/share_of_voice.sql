-- Each symbol's share and rank per day, and its rank the day before.
WITH ranked AS (
    SELECT day, symbol, mentions, mentions / nullif(sum(mentions) OVER (PARTITION BY day), 0) AS share,
           rank() OVER (PARTITION BY day ORDER BY mentions DESC) AS day_rank
    FROM {{daily_mentions}}
)
FROM ranked LEFT JOIN (SELECT day + 1 AS day, symbol, day_rank AS previous_rank FROM ranked) USING (day, symbol)
