-- The status and record counts of every response of both feeds.
WITH pages AS (
    SELECT 'listings' AS feed, page_id, status, items FROM {{listing_page_items}}
    UNION ALL
    SELECT 'quotes', page_id, status, items FROM {{quote_page_items}}
), flaws AS (
    SELECT 'listings' AS feed, page_id, count(DISTINCT pos) AS bad_records
    FROM {{flatten_listings}} WHERE symbol IS NULL OR last_updated IS NULL GROUP BY page_id
    UNION ALL
    SELECT 'quotes', page_id, count(DISTINCT pos) FROM {{unpivot_quotes}} WHERE last_updated_at IS NULL GROUP BY page_id
)
SELECT feed, page_id, count(*) AS copies, status, coalesce(len(items), 0) AS records,
       coalesce(bad_records, 0) AS bad_records
FROM pages LEFT JOIN flaws USING (feed, page_id)
GROUP BY ALL
