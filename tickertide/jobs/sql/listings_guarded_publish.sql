-- Each load's damage, whether it is accepted, and the load that is served after it.
WITH loads AS (
    SELECT load_at,
           count(DISTINCT page) - count(DISTINCT page) FILTER (status = 'ok') AS missing_pages,
           sum(records)::BIGINT AS records,
           sum(bad_records)::BIGINT AS bad_records
    FROM {{feed_page_validation}} JOIN (SELECT DISTINCT page_id, load_at, page FROM listing_pages) USING (page_id)
    WHERE feed = 'listings'
    GROUP BY load_at
), assessed AS (
    SELECT *, missing_pages = 0 AND bad_records = 0 AND records > 0 AS accepted FROM loads
)
SELECT *, max(load_at) FILTER (accepted) OVER (ORDER BY load_at) AS served_load_at FROM assessed
