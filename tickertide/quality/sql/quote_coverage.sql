-- Requests and answers per coin, with ASCII letters in lower case.
WITH events AS (
    SELECT DISTINCT * FROM {{unpivot_quotes}}
    UNION ALL BY NAME
    FROM coin_requests
)
SELECT translate(coin, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS coin,
       count(request_no) AS requests,
       count(DISTINCT load_at) AS loads_answered,
       count(page_id) AS answers,
       count(*) FILTER (usd > 0) AS priced_answers,
       count(*) FILTER (epoch(fetched_at) - last_updated_at > 3600) AS stale_answers,
       max(last_updated_at) AS last_updated_at
FROM events
GROUP BY 1
