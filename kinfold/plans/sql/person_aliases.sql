-- Married names of wives and fathers' surnames of biological children, where they differ.
WITH f AS ({{families}}),
k AS ({{family_children}}),
pl AS ({{person_life}}),
x AS (
  SELECT f.tree_id, f.wife_id AS person_id, h.surname AS alias, o.surname AS own, f.family_id, 'MARRIED_NAME' AS alias_type
  FROM f JOIN pl h ON h.tree_id = f.tree_id AND h.person_id = f.husband_id
  JOIN pl o ON o.tree_id = f.tree_id AND o.person_id = f.wife_id
  WHERE f.relationship_type IS NULL
  UNION ALL
  SELECT k.tree_id, k.child_id, h.surname, o.surname, k.family_id, 'FATHER_SURNAME'
  FROM k JOIN f ON f.tree_id = k.tree_id AND f.family_id = k.family_id
  JOIN pl h ON h.tree_id = f.tree_id AND h.person_id = f.husband_id
  JOIN pl o ON o.tree_id = k.tree_id AND o.person_id = k.child_id
  WHERE k.father_relation = 'biological'
)
SELECT tree_id, person_id, alias, alias_type,
       CASE alias_type WHEN 'MARRIED_NAME' THEN 'married name via ' ELSE 'father''s surname via ' END || min(family_id) AS note
FROM x WHERE alias IS NOT NULL AND own IS NOT NULL AND lower(trim(alias)) <> lower(trim(own))
GROUP BY tree_id, person_id, alias, alias_type
