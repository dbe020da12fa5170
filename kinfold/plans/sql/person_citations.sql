-- Level-1 SOUR lines of person records with the first text of each citation field.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
c AS (SELECT * FROM t WHERE tag = 'SOUR' AND level = 1 AND record_xref LIKE '@I%'),
f AS (
  SELECT file_id, citation_root_line_no,
         arg_min(CASE WHEN tag = 'PAGE' THEN full_text END, CASE WHEN tag = 'PAGE' THEN line_no END) AS page,
         arg_min(CASE WHEN tag = 'DATE' THEN full_text END, CASE WHEN tag = 'DATE' THEN line_no END) AS date_raw,
         arg_min(CASE WHEN tag = 'TEXT' THEN full_text END, CASE WHEN tag = 'TEXT' THEN line_no END) AS text,
         arg_min(CASE WHEN tag = 'NOTE' THEN full_text END, CASE WHEN tag = 'NOTE' THEN line_no END) AS note,
         arg_min(CASE WHEN tag = 'WWW' THEN full_text END, CASE WHEN tag = 'WWW' THEN line_no END) AS url
  FROM t WHERE citation_root_line_no IS NOT NULL GROUP BY ALL
)
SELECT c.tree_id, c.record_xref AS person_id, c.value AS source_xref, c.line_no, f.page, f.date_raw, f.text,
       f.note, f.url
FROM c LEFT JOIN f ON f.file_id = c.file_id AND f.citation_root_line_no = c.line_no
