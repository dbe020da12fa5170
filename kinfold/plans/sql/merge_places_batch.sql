-- Verdict per merge request against freshly seeded canonical places; cycles found by walking target pointers.
WITH RECURSIVE cp AS ({{create_canonical_places}}),
canon AS (SELECT DISTINCT tree_id, canonical_id, preferred_name FROM cp WHERE canonical_id IS NOT NULL),
affected AS (SELECT tree_id, canonical_id, count(*) AS n FROM cp WHERE canonical_id IS NOT NULL GROUP BY ALL),
multi AS (SELECT tree_id, source_id, count(DISTINCT target_id) AS targets FROM place_merge_requests GROUP BY ALL),
x AS (
  SELECT r.tree_id, r.source_id, r.target_id, r.reason, s.preferred_name AS source_name, t.preferred_name AS target_name,
         CASE WHEN r.source_id = r.target_id THEN 'same_id'
              WHEN r.reason IS NULL OR trim(r.reason) = '' THEN 'blank_reason'
              WHEN s.canonical_id IS NULL THEN 'missing_source'
              WHEN t.canonical_id IS NULL THEN 'missing_target'
              WHEN m.targets > 1 THEN 'conflict' END AS pre,
         coalesce(a.n, 0) AS variants_affected
  FROM place_merge_requests r
  LEFT JOIN canon s ON s.tree_id = r.tree_id AND s.canonical_id = r.source_id
  LEFT JOIN canon t ON t.tree_id = r.tree_id AND t.canonical_id = r.target_id
  LEFT JOIN multi m ON m.tree_id = r.tree_id AND m.source_id = r.source_id
  LEFT JOIN affected a ON a.tree_id = r.tree_id AND a.canonical_id = r.source_id
),
e AS (SELECT DISTINCT tree_id, source_id, target_id FROM x WHERE pre IS NULL),
walk(tree_id, start_id, node_id) AS (
  SELECT tree_id, source_id, target_id FROM e
  UNION
  SELECT w.tree_id, w.start_id, e.target_id FROM walk w JOIN e ON e.tree_id = w.tree_id AND e.source_id = w.node_id
),
cyc AS (SELECT DISTINCT tree_id, start_id AS source_id FROM walk WHERE node_id = start_id)
SELECT x.tree_id, x.source_id, x.target_id, x.reason,
       coalesce(x.pre, CASE WHEN c.source_id IS NOT NULL THEN 'conflict' END, 'valid') AS verdict,
       x.source_name, x.target_name, CAST(x.variants_affected AS BIGINT) AS variants_affected
FROM x LEFT JOIN cyc c ON c.tree_id = x.tree_id AND c.source_id = x.source_id AND x.pre IS NULL
