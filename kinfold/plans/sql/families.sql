-- Family records with the greatest HUSB, WIFE and _SREL values.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id)
SELECT tree_id, record_xref AS family_id,
       max(CASE WHEN level = 1 AND tag = 'HUSB' THEN value END) AS husband_id,
       max(CASE WHEN level = 1 AND tag = 'WIFE' THEN value END) AS wife_id,
       max(CASE WHEN level = 1 AND tag = '_SREL' THEN value END) AS relationship_type
FROM t WHERE record_xref LIKE '@F%'
GROUP BY tree_id, record_xref
HAVING bool_or(level = 0 AND tag = 'FAM')
