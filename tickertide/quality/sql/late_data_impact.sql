-- Per day, the hourly runs' metrics and boards against those had every row landed at its timestamp.
WITH punctual_hours AS (
    SELECT * REPLACE (to_timestamp(timestamp) AS landed_at) FROM mention_hours
), sides AS MATERIALIZED (
    SELECT 'stored' AS side, * FROM {{metrics_hourly_replay}}
    UNION ALL
    SELECT 'recomputed', * FROM (WITH mention_hours AS (FROM punctual_hours) FROM {{metrics_hourly_replay}})
), numbers AS (
    UNPIVOT sides ON COLUMNS('sma|rsd') INTO NAME metric VALUE number
), gaps AS (
    SELECT id, metric, ideal.timestamp, kept.number IS NULL AS is_missing, abs(ideal.number - kept.number) AS distance,
           if(distance > 1e-6 * greatest(1, abs(ideal.number)), distance, 0) AS gap
    FROM (FROM numbers WHERE side = 'recomputed') AS ideal
    LEFT JOIN (FROM numbers WHERE side = 'stored') AS kept USING (id, metric)
), places AS (
    SELECT side, timestamp, board, id,
           row_number() OVER (PARTITION BY side, timestamp, board ORDER BY round(sort_key, 9), id) AS place
    FROM (
        SELECT *, unnest(['trending', 'volatile', 'decreasing']) AS board,
               unnest([-sma1_dif, -rsd_7, sma1_dif]) AS sort_key
        FROM sides
        WHERE timestamp % 3600 = 0 AND run_at = timestamp + 300 AND count >= 100 AND symbol != 'NOT_A_SYMBOL'
    )
    QUALIFY place <= 10
), daily_rows AS (
    SELECT DATE '1970-01-01' + floor(timestamp / 86400)::INT AS day, count(DISTINCT id) AS row_count,
           count(DISTINCT id) FILTER (is_missing) AS missing_rows, count(DISTINCT id) FILTER (gap > 0) AS changed_rows,
           max(gap) FILTER (metric = 'sma1_dif') AS max_sma1_dif_gap,
           max(gap) FILTER (metric = 'rsd_7') AS max_rsd_7_gap
    FROM gaps
    GROUP BY day
), daily_places AS (
    SELECT DATE '1970-01-01' + floor(ideal.timestamp / 86400)::INT AS day, count(*) AS board_places,
           count(*) FILTER (holder.id IS DISTINCT FROM ideal.id) AS changed_places,
           count(*) FILTER (entry.id IS NULL) AS missed_entries
    FROM places AS ideal
    LEFT JOIN places AS holder
      ON holder.side = 'stored' AND (holder.timestamp, holder.board, holder.place) = (ideal.timestamp, ideal.board, ideal.place)
    LEFT JOIN places AS entry
      ON entry.side = 'stored' AND (entry.timestamp, entry.board, entry.id) = (ideal.timestamp, ideal.board, ideal.id)
    WHERE ideal.side = 'recomputed'
    GROUP BY day
)
SELECT daily_rows.*, coalesce(board_places, 0) AS board_places, coalesce(changed_places, 0) AS changed_places,
       coalesce(missed_entries, 0) AS missed_entries
FROM daily_rows LEFT JOIN daily_places USING (day)
