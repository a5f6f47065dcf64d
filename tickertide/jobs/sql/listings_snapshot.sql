-- The first record of each id in the newest usable load, stamped with that load's last record.
WITH newest AS (FROM {{keyed_listings}} QUALIFY load_at = max(load_at) OVER ())
SELECT * EXCLUDE (load_at, page_id, pos)
         REPLACE ((SELECT last(timestamp ORDER BY page_id, pos) FROM newest) AS timestamp)
FROM newest
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id, pos) = 1
