-- Each coin's last positive quote of every hour.
SELECT coin, floor(last_updated_at / 3600)::BIGINT AS hour_no,
       first(usd ORDER BY last_updated_at DESC, usd DESC) AS close_usd
FROM {{unpivot_quotes}}
WHERE usd > 0 AND last_updated_at IS NOT NULL
GROUP BY ALL
