-- Each problem of each raw row.
FROM (
    SELECT id, unnest([
        CASE WHEN coalesce(symbol, '') = '' THEN 'missing_symbol' END,
        CASE WHEN timestamp IS NULL OR date IS NULL THEN 'missing_time' END,
        CASE WHEN timestamp % 3600 != 0 THEN 'off_hour' END,
        CASE WHEN epoch_us(date) != timestamp::HUGEINT * 1000000 THEN 'time_mismatch' END,
        CASE WHEN count IS NULL OR NOT isfinite(count) OR count < 0 THEN 'bad_count' END,
        CASE WHEN sentiment IS NULL OR NOT isfinite(sentiment) THEN 'bad_sentiment' END
    ]) AS problem
    FROM mention_hours
)
WHERE problem IS NOT NULL
