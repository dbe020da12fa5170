-- Repository records with their greatest NAME, ADDR and NOTE text.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id)
SELECT tree_id, record_xref AS repository_id,
       max(CASE WHEN level = 1 AND tag = 'NAME' THEN full_text END) AS name,
       max(CASE WHEN level = 1 AND tag = 'ADDR' THEN full_text END) AS address,
       max(CASE WHEN level = 1 AND tag = 'NOTE' THEN full_text END) AS note
FROM t WHERE record_xref LIKE '@R%'
GROUP BY tree_id, record_xref
HAVING bool_or(level = 0 AND tag = 'REPO')
