-- The hourly table, cleaned, with each row's spelling and matched token.
WITH raw_rows AS (FROM mention_hours)
FROM {{cleaned_raw_rows}}
