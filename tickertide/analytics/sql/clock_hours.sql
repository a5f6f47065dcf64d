-- Every hour from a symbol's first to its last, with 0 mentions in the silent ones.
SELECT symbol, hour_no, coalesce(mentions, 0) AS mentions, mentions IS NOT NULL AS has_rows
FROM (
    SELECT symbol, unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no
    FROM {{valid_mentions}}
    GROUP BY symbol
)
LEFT JOIN {{hourly_mentions}} USING (symbol, hour_no)
