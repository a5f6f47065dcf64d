-- The rows whose direction of sentiment is opposite to the symbol's previous one.
WITH framed AS (
    SELECT *, avg(sentiment) OVER (series ROWS 23 PRECEDING) AS sentiment_sma1,
           avg(sentiment) OVER (series ROWS 167 PRECEDING) AS sentiment_sma7
    FROM {{valid_mentions}}
    WINDOW series AS (PARTITION BY symbol ORDER BY date NULLS LAST, id)
)
SELECT id, symbol, timestamp, if(sentiment_sma1 > sentiment_sma7, 'up', 'down') AS direction,
       sentiment_sma1, sentiment_sma7
FROM framed
WHERE abs(sentiment_sma1 - sentiment_sma7) > 0.050001
QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY date NULLS LAST, id)
