-- Each quote page with its status and, if it is ok, its coins and their entries.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM quote_pages
)
SELECT page_id, load_at, page, fetched_at,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(document, '$.*')) THEN 'ok'
            ELSE 'wrong_shape' END AS status,
       CASE WHEN status = 'ok' THEN json_keys(document) END AS coins,
       CASE WHEN status = 'ok' THEN json_extract(document, '$.*') END AS items
FROM parsed
