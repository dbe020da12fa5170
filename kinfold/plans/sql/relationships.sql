-- Spouse edges and parent-to-child edges of each family.
WITH f AS ({{families}}), c AS ({{family_children}})
SELECT DISTINCT * FROM (
  SELECT tree_id, husband_id AS from_id, wife_id AS to_id, 'spouse' AS type, CAST(NULL AS VARCHAR) AS relation, family_id
  FROM f WHERE husband_id IS NOT NULL AND wife_id IS NOT NULL
  UNION ALL
  SELECT c.tree_id, f.husband_id, c.child_id, 'parent', c.father_relation, c.family_id
  FROM c JOIN f ON f.tree_id = c.tree_id AND f.family_id = c.family_id WHERE f.husband_id IS NOT NULL
  UNION ALL
  SELECT c.tree_id, f.wife_id, c.child_id, 'parent', c.mother_relation, c.family_id
  FROM c JOIN f ON f.tree_id = c.tree_id AND f.family_id = c.family_id WHERE f.wife_id IS NOT NULL
)
