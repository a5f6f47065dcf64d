-- The boards after each of the last three hourly runs.
WITH runs AS (
    SELECT unnest([max(timestamp) - 7200, max(timestamp) - 3600, max(timestamp)]) AS run FROM mention_hours
), run_rows AS (
    FROM {{cleaned_hours}} JOIN runs ON epoch(landed_at) <= run + 300 AND timestamp BETWEEN run - 1296000 AND run
), first_writes AS (
    SELECT DISTINCT ON (id) * RENAME (run AS written)
    FROM {{metrics_per_run}}
    WHERE timestamp > run - 86400
    ORDER BY run
), stored_metrics AS (
    FROM first_writes JOIN runs ON written <= run
), loads AS (
    FROM {{keyed_listings}} JOIN runs ON epoch(load_at) <= run + 300
    QUALIFY load_at = max(load_at) OVER (PARTITION BY run)
), best_prices AS (
    SELECT DISTINCT ON (run, symbol) run, symbol, price, percent_change_24h
    FROM (SELECT DISTINCT ON (run, id) * FROM loads ORDER BY page_id, pos)
    ORDER BY price DESC, percent_change_24h DESC
)
SELECT run AS run_end, board, place, id, timestamp, date, symbol, count, symbol_sma1, sma1_dif, symbol_sma7, sma7_dif,
       sentiment, rsd_1, rsd_7, coalesce(price, 0) AS price, coalesce(percent_change_24h, 0) AS percent_change_24h
FROM {{boards_per_run}} LEFT JOIN best_prices USING (run, symbol)
