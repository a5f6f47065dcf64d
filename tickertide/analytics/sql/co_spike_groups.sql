-- The connected groups of symbols that spike in the same hour on at least three days.
WITH RECURSIVE spike_rows AS (
    FROM {{mention_spikes}}
), linked AS (
    SELECT one.symbol, other.symbol AS partner
    FROM spike_rows one JOIN spike_rows other USING (hour_start)
    WHERE one.symbol != other.symbol
    GROUP BY ALL
    HAVING count(DISTINCT floor(epoch(hour_start) / 86400)) >= 3
), reach AS (
    SELECT symbol, symbol AS reached FROM spike_rows
    UNION
    SELECT reach.symbol, partner FROM reach JOIN linked ON linked.symbol = reached
)
SELECT symbol,
       (SELECT count(*) FROM spike_rows WHERE spike_rows.symbol = reach.symbol) AS spikes,
       (SELECT count(*) FROM linked WHERE linked.symbol = reach.symbol) AS links,
       min(reached) AS group_symbol, count(*) AS group_size
FROM reach
GROUP BY symbol
