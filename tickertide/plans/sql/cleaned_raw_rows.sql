-- The rows of the enclosing statement's raw_rows, cleaned.
WITH matches AS (
    SELECT spelling, arg_min(token, priority) AS token
    FROM (SELECT DISTINCT symbol AS spelling FROM raw_rows)
    JOIN ticker_dictionary ON starts_with(spelling, token)
    GROUP BY spelling
)
SELECT raw_rows.* REPLACE (
           coalesce(token, if(regexp_full_match(symbol, '[a-zA-Z]{1,4}'), symbol, 'NOT_A_SYMBOL')) AS symbol,
           if(isfinite(count), count, NULL) AS count,
           if(isfinite(sentiment), sentiment, NULL) AS sentiment),
       raw_rows.symbol AS raw_symbol, token
FROM raw_rows LEFT JOIN matches ON symbol = spelling
