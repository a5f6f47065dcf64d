-- Each listing page with its status and, if it is ok, its records.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM listing_pages
)
SELECT page_id, load_at, page, fetched_at,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.data') = 'ARRAY' THEN 'ok'
            ELSE 'wrong_shape' END AS status,
       CASE WHEN status = 'ok' THEN json_extract(document, '$.data[*]') END AS items
FROM parsed
