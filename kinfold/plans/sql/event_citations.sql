-- SOUR lines at level 2 or deeper inside events, with the first text of each citation field.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
ev AS ({{generate_events}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
c AS (
  SELECT t.*, e.event_id FROM t JOIN ev e ON e.tree_id = t.tree_id AND e.line_no = t.event_line_no
  WHERE t.tag = 'SOUR' AND t.level >= 2
),
f AS (
  SELECT file_id, citation_root_line_no,
         arg_min(CASE WHEN tag = 'DATE' THEN full_text END, CASE WHEN tag = 'DATE' THEN line_no END) AS date_raw,
         arg_min(CASE WHEN tag = 'PAGE' THEN full_text END, CASE WHEN tag = 'PAGE' THEN line_no END) AS page,
         arg_min(CASE WHEN tag = 'TEXT' THEN full_text END, CASE WHEN tag = 'TEXT' THEN line_no END) AS text,
         arg_min(CASE WHEN tag = 'NOTE' THEN full_text END, CASE WHEN tag = 'NOTE' THEN line_no END) AS note,
         arg_min(CASE WHEN tag = 'WWW' THEN full_text END, CASE WHEN tag = 'WWW' THEN line_no END) AS url,
         arg_min(CASE WHEN tag = '_APID' THEN full_text END, CASE WHEN tag = '_APID' THEN line_no END) AS apid,
         arg_min(CASE WHEN tag = '_HPID' THEN full_text END, CASE WHEN tag = '_HPID' THEN line_no END) AS hpid,
         arg_min(CASE WHEN tag = '_WPID' THEN full_text END, CASE WHEN tag = '_WPID' THEN line_no END) AS wpid
  FROM t WHERE citation_root_line_no IS NOT NULL GROUP BY ALL
)
SELECT c.tree_id, c.event_id, c.value AS source_xref, c.line_no, f.date_raw, f.page, f.text, f.note, f.url,
       f.apid, f.hpid, f.wpid
FROM c LEFT JOIN f ON f.file_id = c.file_id AND f.citation_root_line_no = c.line_no
