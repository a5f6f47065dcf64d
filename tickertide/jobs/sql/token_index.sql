-- The valid symbols that ever had a count above 10.
SELECT DISTINCT symbol, NULL::TEXT AS name FROM {{valid_mentions}} WHERE count > 10
