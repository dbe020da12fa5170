-- Media records with their greatest descriptive values.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id)
SELECT tree_id, record_xref AS media_id,
       max(CASE WHEN level = 1 AND tag = 'TYPE' THEN value END) AS type,
       max(CASE WHEN level = 1 AND tag = '_MTYPE' THEN value END) AS media_type,
       max(CASE WHEN level = 1 AND tag = 'TITL' THEN value END) AS title,
       max(CASE WHEN level = 1 AND tag = 'DATE' THEN value END) AS date_raw,
       max(CASE WHEN level = 1 AND tag = '_DSCR' THEN value END) AS description,
       max(CASE WHEN level = 1 AND tag = '_OID' THEN value END) AS object_ref,
       max(CASE WHEN level = 1 AND tag = '_CREA' THEN value END) AS created
FROM t WHERE record_xref LIKE '@O%'
GROUP BY tree_id, record_xref
HAVING bool_or(level = 0 AND tag = 'OBJE')
