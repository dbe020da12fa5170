-- Notes of events (unblocked) and of source records, joined in line order with a blank line.
WITH h AS ({{enrich_export_lines}}),
owned AS (
  SELECT file_id, 'event' AS owner_kind, event_line_no AS owner_line_no, line_no, full_text
  FROM h WHERE tag = 'NOTE' AND event_line_no IS NOT NULL AND NOT blocked
  UNION ALL
  SELECT file_id, 'source', source_root_line_no, line_no, full_text
  FROM h WHERE tag = 'NOTE' AND source_root_line_no IS NOT NULL
)
SELECT file_id, owner_kind, owner_line_no, string_agg(full_text, chr(10) || chr(10) ORDER BY line_no) AS note
FROM owned GROUP BY ALL
