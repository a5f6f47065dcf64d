-- Tidied spellings that no token matches and that were mentioned in earnest.
WITH unmatched AS (
    SELECT *, translate(trim(raw_symbol, ' $'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS candidate
    FROM {{cleaned_hours}}
    WHERE token IS NULL
)
SELECT candidate, count(*) AS row_count, sum(count) AS mentions, count(DISTINCT raw_symbol) AS spellings,
       candidate IN (SELECT token FROM ticker_dictionary) AS in_dictionary,
       candidate IN (SELECT symbol FROM {{flatten_listings}} WHERE symbol IS NOT NULL) AS listed
FROM unmatched
WHERE regexp_matches(candidate, '[A-Z]')
GROUP BY candidate
HAVING max(count) > 10
