-- Line count and SHA-256 over the ordered SHA-256 of each parsed line.
WITH lines AS ({{ingest_lines}}),
hashed AS (
  SELECT tree_id, file_id, line_no,
         sha256(coalesce(CAST(level AS VARCHAR), '') || '||' || coalesce(xref_id, '') || '||' || coalesce(tag, '')
                || '||' || coalesce(value, '')) AS h
  FROM lines
)
SELECT any_value(tree_id) AS tree_id, file_id, count(*) AS line_count, sha256(string_agg(h, '||' ORDER BY line_no)) AS hash
FROM hashed GROUP BY file_id
