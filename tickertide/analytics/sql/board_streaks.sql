-- Each unbroken run of hours that a symbol spent on a board.
WITH stays AS (
    SELECT board, symbol, timestamp, min(place) AS place,
           timestamp - 3600 * row_number() OVER (PARTITION BY board, symbol ORDER BY timestamp) AS run
    FROM {{board_history}}
    GROUP BY board, symbol, timestamp
)
SELECT board, symbol, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS hours,
       min(place) AS best_place
FROM stays
GROUP BY board, symbol, run
