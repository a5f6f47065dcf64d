-- The three boards at every whole hour.
WITH scored AS (
    SELECT timestamp, id, symbol, count, unnest(['trending', 'volatile', 'decreasing']) AS board,
           unnest([sma1_dif, rsd_7, sma1_dif]) AS score
    FROM {{metrics_full_history}}
    WHERE symbol != 'NOT_A_SYMBOL' AND count >= 100 AND timestamp % 3600 = 0
)
SELECT timestamp, board,
       row_number() OVER (
           PARTITION BY timestamp, board ORDER BY round(if(board = 'decreasing', score, -score), 9), id
       )::INT AS place,
       id, symbol, count, score
FROM scored
QUALIFY place <= 10
