-- New, repeated and revised messages per hour of delivery.
WITH messages AS (
    SELECT delivery_id, delivered_at, id, (timezone, timestamp, date, symbol, count, sentiment) AS content,
           if(isfinite(count), count, 0) AS mentions, count(*) AS copies
    FROM mention_deliveries
    GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER history AS attempt,
           content IS DISTINCT FROM first(content) OVER history AS differs,
           if(lead(delivery_id) OVER history IS NULL AND id IS NOT NULL,
              mentions - first(mentions) OVER history, 0) AS moved
    FROM messages
    WINDOW history AS (PARTITION BY id ORDER BY delivery_id)
)
SELECT to_timestamp(floor(epoch(delivered_at) / 3600) * 3600) AS hour_start,
       sum(copies)::BIGINT AS row_count,
       count(*) AS messages,
       count(id) FILTER (attempt = 1) AS first_deliveries,
       count(id) FILTER (attempt > 1 AND NOT differs) AS repeats,
       count(id) FILTER (differs) AS revisions,
       count(*) - count(id) AS without_id,
       sum(moved) AS revised_mentions
FROM compared
GROUP BY ALL
