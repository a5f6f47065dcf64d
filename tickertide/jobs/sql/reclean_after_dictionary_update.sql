-- The rows whose symbol changes once every listed ticker is a token and the longest token wins.
WITH tokens AS (
    SELECT token FROM ticker_dictionary UNION SELECT symbol FROM {{flatten_listings}} WHERE symbol != ''
), matches AS (
    SELECT raw_symbol, arg_max(token, length(token)) AS longest
    FROM (SELECT DISTINCT symbol AS raw_symbol FROM mention_hours) JOIN tokens ON starts_with(raw_symbol, token)
    GROUP BY raw_symbol
)
SELECT id, timestamp, raw_symbol, symbol AS old_symbol, longest AS new_symbol
FROM {{cleaned_hours}} JOIN matches USING (raw_symbol)
WHERE symbol != longest
