-- Undeleted, parseable documents not yet transcribed or skipped: first 50 per tree by path, then file id.
WITH lg AS ({{document_run_log}}),
cat AS ({{document_catalog}}),
x AS (
  SELECT f.tree_id, f.file_id, f.path, f.size, f.modified_at,
         row_number() OVER (PARTITION BY f.tree_id ORDER BY f.path, f.file_id) AS rn
  FROM document_files f
  WHERE NOT coalesce(f.deleted, false)
    AND f.file_id NOT IN (SELECT file_id FROM lg WHERE status IN ('success', 'skipped'))
    AND f.file_id IN (SELECT file_id FROM cat WHERE parse_ok)
)
SELECT tree_id, file_id, path, size, modified_at FROM x WHERE rn <= 50
