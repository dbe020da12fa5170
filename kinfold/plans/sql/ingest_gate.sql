-- Skip, block or accept each tree's newest export against the load ledger.
WITH latest AS ({{latest_export}}),
fp AS ({{export_fingerprint}}),
prev AS (
  SELECT tree_id, file_id AS prev_file_id, line_count AS prev_line_count, hash AS prev_hash, size AS prev_size
  FROM (SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY ingested_at DESC, file_id DESC) rn FROM ingest_ledger)
  WHERE rn = 1
),
x AS (
  SELECT l.tree_id, l.file_id, fp.line_count, fp.hash, p.prev_file_id, p.prev_line_count, p.prev_hash,
         CASE WHEN p.prev_line_count IS NULL OR p.prev_line_count = 0 OR fp.line_count IS NULL THEN 1.0
              ELSE fp.line_count / p.prev_line_count END AS lr,
         CASE WHEN p.prev_size IS NULL OR p.prev_size = 0 OR l.size IS NULL THEN 1.0
              ELSE l.size / p.prev_size END AS sr,
         EXISTS (SELECT 1 FROM ingest_ledger g WHERE g.file_id = l.file_id) AS loaded
  FROM latest l LEFT JOIN fp ON fp.file_id = l.file_id LEFT JOIN prev p ON p.tree_id = l.tree_id
)
SELECT tree_id, file_id, line_count, hash, prev_file_id, prev_line_count, prev_hash,
       CASE WHEN loaded THEN 'skip_loaded'
            WHEN hash = prev_hash AND lr BETWEEN 0.99 AND 1.01 AND sr BETWEEN 0.99 AND 1.01 THEN 'skip_unchanged'
            WHEN lr < 0.5 THEN 'block_truncated'
            ELSE 'accept' END AS decision
FROM x
