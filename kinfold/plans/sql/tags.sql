-- Tag definitions with the name of their category record.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
tg AS (
  SELECT tree_id, record_xref AS tag_id,
         max(CASE WHEN level = 1 AND tag = 'NAME' THEN value END) AS name,
         max(CASE WHEN level = 1 AND tag = 'NOTE' THEN value END) AS note,
         max(CASE WHEN level = 1 AND tag = '_MTCAT' THEN value END) AS category_id
  FROM t WHERE record_xref LIKE '@T%' GROUP BY tree_id, record_xref
),
cat AS (
  SELECT tree_id, record_xref AS category_id, max(CASE WHEN level = 1 AND tag = 'NAME' THEN value END) AS category_name
  FROM t WHERE record_xref LIKE '@C%' GROUP BY tree_id, record_xref
)
SELECT tg.tree_id, tg.tag_id, tg.name, tg.note, tg.category_id, c.category_name
FROM tg LEFT JOIN cat c ON c.tree_id = tg.tree_id AND c.category_id = tg.category_id
