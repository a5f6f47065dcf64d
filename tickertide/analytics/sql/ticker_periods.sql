-- Each run of a coin's listings with one ticker.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY load_at)
              - row_number() OVER (PARTITION BY slug, symbol ORDER BY load_at) AS run
    FROM {{listings_per_load}}
)
SELECT slug, symbol, min(load_at) AS valid_from,
       lead(min(load_at)) OVER (PARTITION BY slug ORDER BY min(load_at)) AS valid_to, count(*) AS loads
FROM runs
GROUP BY slug, symbol, run
