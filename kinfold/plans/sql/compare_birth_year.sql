-- Birth years read with high or medium confidence against the tree's birth year (note left open).
WITH f AS ({{extract_transcript_facts}}),
pl AS ({{person_life}}),
x AS (
  SELECT DISTINCT file_id, person_id, fact_value, fact_year FROM f
  WHERE fact_type = 'birth_year' AND confidence IN ('high', 'medium')
),
y AS (
  SELECT d.tree_id, x.*, coalesce(x.fact_year, TRY_CAST(nullif(regexp_extract(x.fact_value, '([0-9]{4})', 1), '') AS INTEGER)) AS ty,
         pl.birth_year AS tv
  FROM x JOIN document_files d ON d.file_id = x.file_id
  LEFT JOIN pl ON pl.tree_id = d.tree_id AND pl.person_id = x.person_id
),
g AS (SELECT *, abs(ty - tv) AS gap FROM y)
SELECT tree_id, person_id, file_id, 'birth_year' AS fact_type, CAST(ty AS VARCHAR) AS transcript_value,
       CAST(tv AS VARCHAR) AS tree_value,
       CASE WHEN tv IS NULL THEN 'TRANSCRIPT_ONLY' WHEN gap <= 1 THEN 'MATCH' ELSE 'CONFLICT' END AS status,
       CASE WHEN gap = 1 THEN 'LOW' WHEN gap BETWEEN 2 AND 3 THEN 'MEDIUM' WHEN gap > 3 THEN 'HIGH' END AS severity
FROM g
