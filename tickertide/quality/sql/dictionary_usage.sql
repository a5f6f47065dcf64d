-- The rows and spellings that each token matches, and the token that shadows it.
WITH tokens AS (
    SELECT token, count(*) AS entries FROM ticker_dictionary GROUP BY token
), parents AS (
    SELECT child.token, arg_min(parent.token, parent.priority) AS parent_token
    FROM tokens child JOIN ticker_dictionary parent
      ON starts_with(child.token, parent.token) AND child.token != parent.token
    GROUP BY child.token
)
SELECT token, entries,
       coalesce(sum(row_count) FILTER (match_rule = 'exact'), 0)::BIGINT AS exact_rows,
       coalesce(sum(row_count) FILTER (match_rule = 'prefix'), 0)::BIGINT AS prefix_rows,
       count(*) FILTER (match_rule = 'prefix') AS spellings,
       first(raw_symbol ORDER BY row_count DESC, raw_symbol) FILTER (match_rule = 'prefix') AS top_spelling,
       parent_token
FROM tokens LEFT JOIN parents USING (token) LEFT JOIN {{symbol_mapping}} ON symbol = token
GROUP BY ALL
