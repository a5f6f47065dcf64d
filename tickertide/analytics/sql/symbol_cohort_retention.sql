-- The share of each weekly cohort that is active in each later week.
WITH active AS (
    SELECT DISTINCT symbol, date_trunc('week', DATE '1970-01-01' + day_no)::DATE AS active_week
    FROM {{valid_mentions}}
    WHERE count > 10
), chances AS (
    SELECT symbol, cohort_week,
           unnest(generate_series(0, ((SELECT max(active_week) FROM active) - cohort_week) // 7))::INT AS weeks_since
    FROM (SELECT symbol, min(active_week) AS cohort_week FROM active GROUP BY symbol)
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(active_week) AS active_symbols,
       count(active_week) / count(*) AS retention
FROM chances LEFT JOIN active ON active.symbol = chances.symbol AND active_week = cohort_week + 7 * weeks_since
GROUP BY ALL
