-- Principals of person events, spouses of family marriages, and biological parents of child births.
WITH ev AS ({{generate_events}}),
fam AS ({{families}}),
kids AS ({{family_children}}),
rows AS (
  SELECT tree_id, event_id, record_xref AS person_id, 'principal' AS role, 'recorded' AS origin
  FROM ev WHERE record_xref LIKE '@I%' AND type NOT IN ('NAME', 'SEX', 'FACT')
  UNION ALL
  SELECT e.tree_id, e.event_id, f.husband_id, 'husband', 'recorded'
  FROM ev e JOIN fam f ON f.tree_id = e.tree_id AND f.family_id = e.record_xref
  WHERE e.type = 'MARR' AND f.husband_id IS NOT NULL
  UNION ALL
  SELECT e.tree_id, e.event_id, f.wife_id, 'wife', 'recorded'
  FROM ev e JOIN fam f ON f.tree_id = e.tree_id AND f.family_id = e.record_xref
  WHERE e.type = 'MARR' AND f.wife_id IS NOT NULL
  UNION ALL
  SELECT e.tree_id, e.event_id, f.husband_id, 'father', 'derived'
  FROM ev e JOIN kids k ON k.tree_id = e.tree_id AND k.child_id = e.record_xref
  JOIN fam f ON f.tree_id = k.tree_id AND f.family_id = k.family_id
  WHERE e.type IN ('BIRT', 'BAPM', 'CHR') AND k.father_relation = 'biological' AND f.husband_id IS NOT NULL
  UNION ALL
  SELECT e.tree_id, e.event_id, f.wife_id, 'mother', 'derived'
  FROM ev e JOIN kids k ON k.tree_id = e.tree_id AND k.child_id = e.record_xref
  JOIN fam f ON f.tree_id = k.tree_id AND f.family_id = k.family_id
  WHERE e.type IN ('BIRT', 'BAPM', 'CHR') AND k.mother_relation = 'biological' AND f.wife_id IS NOT NULL
)
SELECT DISTINCT * FROM rows
