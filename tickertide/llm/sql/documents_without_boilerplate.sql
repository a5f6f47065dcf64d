-- Each text without the lines that at least five, and over one in a hundred, of its source's documents hold.
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS place FROM documents)
), judged AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS pages,
           content != '' AND pages >= 5 AND pages / total > 0.01 AS dropped
    FROM lines JOIN (SELECT source, count(*) AS total FROM documents GROUP BY source) AS hosts
      ON lines.source IS NOT DISTINCT FROM hosts.source
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) FILTER (dropped) AS lines_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
