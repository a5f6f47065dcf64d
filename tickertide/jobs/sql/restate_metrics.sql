-- The ids whose full-history metrics change once the last delivery of each id is applied.
WITH logged AS MATERIALIZED (
    FROM {{metrics_full_history}}
), corrected AS MATERIALIZED (
    WITH raw_rows AS (FROM {{upsert_mention_revisions}}),
         run_rows AS (SELECT *, 0 AS run FROM {{cleaned_raw_rows}} WHERE timestamp IS NOT NULL)
    SELECT * EXCLUDE (run) FROM {{metrics_per_run}}
), restated AS (
    SELECT id
    FROM (UNPIVOT corrected ON COLUMNS(* EXCLUDE (id, timezone, timestamp, date, symbol))) AS fresh
    JOIN (UNPIVOT logged ON COLUMNS(* EXCLUDE (id, timezone, timestamp, date, symbol))) AS kept USING (id, name)
    WHERE abs(fresh.value - kept.value) > 1e-6 * greatest(1, abs(fresh.value))
       OR fresh.timezone IS DISTINCT FROM kept.timezone OR fresh.timestamp != kept.timestamp
       OR fresh.date IS DISTINCT FROM kept.date OR fresh.symbol != kept.symbol
)
SELECT 'added' AS change, * FROM corrected ANTI JOIN logged USING (id)
UNION ALL
SELECT 'removed', * FROM logged ANTI JOIN corrected USING (id)
UNION ALL
SELECT 'restated', * FROM corrected SEMI JOIN restated USING (id)
