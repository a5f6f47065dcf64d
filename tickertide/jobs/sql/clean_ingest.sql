-- The cleaned rows that no earlier ingest copied.
FROM {{clean_mentions}} ANTI JOIN copied_ids USING (id)
