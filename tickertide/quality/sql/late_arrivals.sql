-- How late each day's rows landed.
SELECT DATE '1970-01-01' + floor(timestamp / 86400)::INT AS day,
       count(*) AS row_count,
       count(*) FILTER (delay >= 3600) AS late_rows,
       count(*) FILTER (delay >= 86400) AS missed_rows,
       coalesce(sum(count) FILTER (delay >= 86400 AND isfinite(count)), 0) AS missed_mentions,
       max(delay) AS max_delay
FROM (SELECT *, floor(epoch(landed_at))::BIGINT - timestamp AS delay FROM mention_hours)
WHERE timestamp IS NOT NULL
GROUP BY ALL
