WITH texts AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), widespread AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 5
), judged AS (
    SELECT doc_id, place, line, content IN (SELECT content FROM widespread) AS goes FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
