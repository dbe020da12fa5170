-- Birth places read with high or medium confidence against the tree's birth place (note left open).
WITH f AS ({{extract_transcript_facts}}),
pl AS ({{person_life}}),
x AS (
  SELECT DISTINCT file_id, person_id, fact_value, fact_year FROM f
  WHERE fact_type = 'birth_place' AND confidence IN ('high', 'medium')
),
y AS (
  SELECT d.tree_id, x.*, pl.birth_place AS tv, lower(trim(x.fact_value)) AS a, lower(trim(pl.birth_place)) AS b
  FROM x JOIN document_files d ON d.file_id = x.file_id
  LEFT JOIN pl ON pl.tree_id = d.tree_id AND pl.person_id = x.person_id
)
SELECT tree_id, person_id, file_id, 'birth_place' AS fact_type, fact_value AS transcript_value, tv AS tree_value,
       CASE WHEN tv IS NULL THEN 'TRANSCRIPT_ONLY'
            WHEN a = b OR contains(a, trim(split_part(b, ',', 1))) OR contains(b, trim(split_part(a, ',', 1))) THEN 'MATCH'
            ELSE 'CONFLICT' END AS status,
       CASE WHEN a <> b THEN 'MEDIUM' END AS severity
FROM y
