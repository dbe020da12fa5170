-- DNA-tagged people with each kit citation of theirs, the details read from it and the synced match.
WITH tg AS ({{tags}}),
pt AS ({{person_tags}}),
pc AS ({{person_citations}}),
st AS ({{load_dna_matches}}),
roles AS (
  SELECT tree_id, tag_id, CASE name WHEN 'DNA Match' THEN 'match' WHEN 'Common Ancestor' THEN 'ancestor'
                                    WHEN 'DNA Connection' THEN 'connection' END AS role
  FROM tg
),
tagged AS (
  SELECT pt.tree_id, pt.person_id, r.role FROM pt JOIN roles r ON r.tree_id = pt.tree_id AND r.tag_id = pt.tag_id
  WHERE r.role IS NOT NULL
),
cit AS (
  SELECT pc.tree_id, pc.person_id, pc.line_no AS citation_line_no, k.kit_id,
         nullif(regexp_replace(trim(pc.page), '^Match ', ''), '') AS match_name,
         TRY_CAST(replace(nullif(regexp_extract(pc.text, 'sharing\s+([0-9][0-9.,]*)\s+cM', 1), ''), ',', '') AS DOUBLE) AS cited_cm,
         TRY_CAST(nullif(regexp_extract(pc.text, '([0-9]+)\s+segments', 1), '') AS INTEGER) AS segments,
         nullif(trim(regexp_extract(pc.text, 'Predicted Relation:\s*([^,]*)', 1)), '') AS predicted_relationship,
         pc.date_raw AS access_date
  FROM pc JOIN dna_kits k ON k.tree_id = pc.tree_id AND k.source_xref = pc.source_xref
)
SELECT t.tree_id, t.person_id, t.role, c.citation_line_no, c.kit_id, c.match_name, c.cited_cm, c.segments,
       c.predicted_relationship, c.access_date, s.shared_cm AS state_shared_cm, s.active AS state_active
FROM tagged t
LEFT JOIN cit c ON c.tree_id = t.tree_id AND c.person_id = t.person_id
LEFT JOIN st s ON s.kit_id = c.kit_id AND s.match_name = c.match_name
