-- Event roots of person and family records with their first DATE, PLAC and TYPE children.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
notes AS ({{assemble_notes}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
ev AS (
  SELECT * FROM t
  WHERE line_no = event_line_no AND NOT blocked AND (record_xref LIKE '@I%' OR record_xref LIKE '@F%')
),
kids AS (
  SELECT file_id, parent_line_no,
         arg_min(CASE WHEN tag = 'DATE' THEN value END, CASE WHEN tag = 'DATE' THEN line_no END) AS date_raw,
         arg_min(CASE WHEN tag = 'PLAC' THEN value END, CASE WHEN tag = 'PLAC' THEN line_no END) AS place_raw,
         arg_min(CASE WHEN tag = 'TYPE' THEN value END, CASE WHEN tag = 'TYPE' THEN line_no END) AS subtype
  FROM t WHERE tag IN ('DATE', 'PLAC', 'TYPE') AND parent_line_no IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT ev.*,
         CAST(row_number() OVER (PARTITION BY tree_id, record_xref ORDER BY line_no) AS INTEGER) AS sequence,
         CAST(row_number() OVER (PARTITION BY tree_id, record_xref, tag ORDER BY line_no) AS INTEGER) AS ordinal
  FROM ev
)
SELECT n.tree_id, sha256(n.record_xref || '|' || n.tag || '|' || CAST(n.sequence AS VARCHAR)) AS event_id,
       n.record_xref, n.line_no, n.tag AS type, k.subtype, n.value, k.date_raw, k.place_raw, no.note,
       n.sequence, n.ordinal
FROM numbered n
LEFT JOIN kids k ON k.file_id = n.file_id AND k.parent_line_no = n.line_no
LEFT JOIN notes no ON no.file_id = n.file_id AND no.owner_kind = 'event' AND no.owner_line_no = n.line_no
