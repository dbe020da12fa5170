-- Media references inside person records, attached to a citation, an event or the person.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
ev AS ({{generate_events}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
m AS (
  SELECT t.*,
         CASE WHEN citation_root_line_no IS NOT NULL THEN 'source_citation'
              WHEN event_line_no IS NOT NULL AND NOT blocked THEN 'event' ELSE 'person' END AS linked_to
  FROM t WHERE tag = 'OBJE' AND level BETWEEN 1 AND 3 AND record_xref LIKE '@I%'
)
SELECT m.tree_id, m.record_xref AS person_id, m.value AS media_id, m.line_no, m.linked_to,
       CASE WHEN m.linked_to = 'event' THEN e.event_id END AS event_id,
       CASE WHEN m.linked_to = 'source_citation' THEN s.value END AS source_xref
FROM m
LEFT JOIN ev e ON e.tree_id = m.tree_id AND e.line_no = m.event_line_no
LEFT JOIN t s ON s.file_id = m.file_id AND s.line_no = m.citation_root_line_no
