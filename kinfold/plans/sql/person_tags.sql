-- Level-1 tag lines of person records.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id)
SELECT tree_id, record_xref AS person_id, value AS tag_id, line_no
FROM t WHERE level = 1 AND tag = '_MTTAG' AND record_xref LIKE '@I%'
