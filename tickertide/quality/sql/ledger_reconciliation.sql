-- The ids that are in only one of the source and the progress table.
SELECT id, 'orphan' AS status, copied_at AS seen_at FROM copied_ids ANTI JOIN mention_hours USING (id)
UNION ALL
SELECT id, if(landed_at <= (SELECT max(copied_at) FROM copied_ids), 'skipped', 'pending'), landed_at
FROM mention_hours ANTI JOIN copied_ids USING (id)
