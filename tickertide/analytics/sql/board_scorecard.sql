-- Forward returns summed up per board and place.
SELECT board, place, count(*) AS entries, count(forward_return) AS priced_entries,
       avg(forward_return) AS mean_return, stddev_samp(forward_return) AS return_sd,
       count(*) FILTER (forward_return > 0) / nullif(priced_entries, 0) AS hit_rate
FROM {{board_forward_returns}}
GROUP BY board, place
