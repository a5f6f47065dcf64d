-- The uncopied rows in batches of 100,000, oldest first.
SELECT (row_number() OVER (ORDER BY timestamp NULLS LAST, id) - 1) // 100000 + 1 AS batch_no, *
FROM {{clean_ingest}}
