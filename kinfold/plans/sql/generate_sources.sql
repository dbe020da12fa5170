-- Level-0 source records with their first level-1 TITL, AUTH, PUBL, TEXT and REPO text and their notes.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
notes AS ({{assemble_notes}}),
rf AS ({{record_fill}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
src AS (SELECT t.*, rf.xref_id FROM t JOIN rf ON rf.file_id = t.file_id AND rf.line_no = t.line_no
        WHERE t.level = 0 AND t.tag = 'SOUR' AND rf.xref_id IS NOT NULL),
kids AS (
  SELECT file_id, parent_line_no,
         arg_min(CASE WHEN tag = 'TITL' THEN full_text END, CASE WHEN tag = 'TITL' THEN line_no END) AS title,
         arg_min(CASE WHEN tag = 'AUTH' THEN full_text END, CASE WHEN tag = 'AUTH' THEN line_no END) AS author,
         arg_min(CASE WHEN tag = 'PUBL' THEN full_text END, CASE WHEN tag = 'PUBL' THEN line_no END) AS publication,
         arg_min(CASE WHEN tag = 'TEXT' THEN full_text END, CASE WHEN tag = 'TEXT' THEN line_no END) AS text,
         arg_min(CASE WHEN tag = 'REPO' THEN full_text END, CASE WHEN tag = 'REPO' THEN line_no END) AS repository_xref
  FROM t WHERE level = 1 AND parent_line_no IS NOT NULL GROUP BY ALL
)
SELECT s.tree_id, s.xref_id AS source_xref, k.title, k.author, k.publication, k.text, k.repository_xref, n.note
FROM src s
LEFT JOIN kids k ON k.file_id = s.file_id AND k.parent_line_no = s.line_no
LEFT JOIN notes n ON n.file_id = s.file_id AND n.owner_kind = 'source' AND n.owner_line_no = s.line_no
