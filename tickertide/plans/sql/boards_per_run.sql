-- The three boards of each run in the enclosing statement's stored_metrics.
WITH latest AS (
    FROM stored_metrics QUALIFY timestamp = max(timestamp) OVER (PARTITION BY run)
), scored AS (
    SELECT unnest(['trending', 'volatile', 'decreasing']) AS board, unnest([-sma1_dif, -rsd_7, sma1_dif]) AS cost, *
    FROM latest
    WHERE count >= 100 AND symbol != 'NOT_A_SYMBOL'
)
SELECT board, row_number() OVER (PARTITION BY run, board ORDER BY cost, id)::INT AS place, * EXCLUDE (board, cost)
FROM scored
QUALIFY place <= 10
