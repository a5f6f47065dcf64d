-- The coins whose ticker differs between successive loads.
WITH listings AS (
    FROM {{listings_per_load}}
), steps AS (
    SELECT load_at AS later, lag(load_at) OVER (ORDER BY load_at) AS earlier
    FROM (SELECT DISTINCT load_at FROM listings)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS load_at, slug,
       CASE WHEN old_symbol IS NULL THEN 'added' WHEN new_symbol IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       old_symbol, new_symbol
FROM (SELECT later, slug, symbol AS old_symbol FROM listings JOIN steps ON load_at = earlier)
FULL JOIN (SELECT later, slug, symbol AS new_symbol FROM listings JOIN steps ON load_at = later) USING (later, slug)
WHERE old_symbol IS DISTINCT FROM new_symbol
