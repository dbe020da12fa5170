-- The newest exports without the details of people who may be alive.
WITH RECURSIVE li AS ({{ingest_lines}}), fi AS ({{record_fill}}), la AS ({{latest_export}}), l AS ({{person_life}}), ev AS ({{generate_events}}),
fam AS ({{families}}), r AS ({{relationships}}),
old AS (
  SELECT tree_id, person_id FROM l WHERE birth_year <= 1930
  UNION SELECT r.tree_id, r.from_id FROM old JOIN r ON r.tree_id = old.tree_id AND r.to_id = old.person_id AND r.type = 'parent'
),
alive AS (
  SELECT tree_id, person_id FROM l
  EXCEPT SELECT * FROM old
  EXCEPT SELECT tree_id, record_xref FROM ev WHERE type IN ('DEAT', 'BURI', 'CREM')
),
x AS (
  SELECT la.tree_id, li.line_no, li.level, li.xref_id, li.tag, li.value, fi.record_xref AS rec,
         (la.tree_id, fi.record_xref) IN (SELECT (tree_id, person_id) FROM alive) AS living,
         (la.tree_id, fi.record_xref) IN (SELECT (f.tree_id, f.family_id) FROM fam f JOIN alive a ON a.tree_id = f.tree_id AND a.person_id IN (f.husband_id, f.wife_id)) AS of_living,
         (la.tree_id, fi.record_xref) IN (SELECT (tree_id, person_id) FROM l UNION ALL SELECT (tree_id, family_id) FROM fam) AS kin
  FROM li JOIN la ON la.file_id = li.file_id JOIN fi ON fi.file_id = li.file_id AND fi.line_no = li.line_no WHERE NOT li.malformed
),
y AS (
  SELECT *, level = 1 AND tag = 'NAME' AND row_number() OVER (PARTITION BY tree_id, rec, level, tag ORDER BY line_no) = 1 AS first_name FROM x
),
z AS (
  SELECT *, CASE WHEN level = 0 THEN true WHEN living THEN first_name OR (level = 1 AND tag IN ('FAMC', 'FAMS'))
                 WHEN of_living THEN level = 1 AND tag IN ('HUSB', 'WIFE', 'CHIL') ELSE true END AS stays
  FROM y
),
gone AS (SELECT tree_id, value AS rec FROM z WHERE kin AND value IS NOT NULL GROUP BY ALL HAVING NOT bool_or(stays))
SELECT tree_id, line_no, concat_ws(' ', CAST(level AS VARCHAR), xref_id, tag, CASE WHEN living AND first_name THEN 'Living' ELSE value END) AS text
FROM z WHERE stays AND ((level = 0 AND xref_id IS NULL) OR kin IS TRUE OR NOT EXISTS (FROM gone g WHERE g.tree_id = z.tree_id AND g.rec = z.rec))
