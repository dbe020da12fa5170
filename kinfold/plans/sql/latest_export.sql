-- Newest synced export per tree; ties broken by the greatest file id.
SELECT tree_id, file_id, file_name, path, size, synced_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY synced_at DESC, file_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM export_manifest)
)
WHERE rn = 1
