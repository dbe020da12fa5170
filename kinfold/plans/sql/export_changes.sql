-- Records added, removed or changed between the two newest exports of each tree.
WITH files AS (
  SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY synced_at DESC, file_id DESC) AS rn
  FROM (SELECT DISTINCT tree_id, file_id, synced_at FROM export_manifest)
),
two AS (SELECT tree_id, file_id, rn = 1 AS is_new FROM files WHERE rn <= 2 AND tree_id IN (SELECT tree_id FROM files WHERE rn = 2)),
l AS (
  SELECT two.tree_id, two.is_new, r.record_xref, l.line_no, l.tag,
         concat_ws(chr(1), l.level, coalesce('x' || l.xref_id, ''), l.tag, coalesce('x' || l.value, '')) AS line
  FROM ({{record_fill}}) r JOIN ({{ingest_lines}}) l USING (file_id, line_no) JOIN two ON two.file_id = l.file_id
  WHERE r.record_xref IS NOT NULL AND NOT l.malformed AND NOT (l.level = 0 AND l.xref_id IS NULL)
),
whole AS (
  SELECT tree_id, record_xref, is_new, string_agg(line, chr(2) ORDER BY line_no) AS content, min_by(tag, line_no) AS record_type
  FROM l GROUP BY ALL
),
diff AS (
  SELECT tree_id, record_xref, sum(greatest(n - o, 0)) AS lines_added, sum(greatest(o - n, 0)) AS lines_removed
  FROM (SELECT tree_id, record_xref, line, count(*) FILTER (is_new) AS n, count(*) FILTER (NOT is_new) AS o FROM l GROUP BY ALL)
  GROUP BY ALL
)
SELECT tree_id, record_xref, coalesce(n.record_type, o.record_type) AS record_type,
       CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(lines_added AS BIGINT) AS lines_added, CAST(lines_removed AS BIGINT) AS lines_removed
FROM (SELECT * FROM whole WHERE is_new) n FULL JOIN (SELECT * FROM whole WHERE NOT is_new) o USING (tree_id, record_xref)
JOIN diff USING (tree_id, record_xref)
WHERE n.content IS DISTINCT FROM o.content
