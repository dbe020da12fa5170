-- Pairs of people of one tree with equal names, birth years at most one apart and a parent in common.
WITH n AS (
  SELECT tree_id, person_id, birth_year,
         nullif(regexp_replace(lower(nfkd(surname)), '[\p{M}\p{P}\s]', '', 'g'), '') AS s,
         nullif(regexp_replace(lower(nfkd(first_name)), '[\p{M}\p{P}\s]', '', 'g'), '') AS f
  FROM ({{person_life}})
),
e AS (SELECT DISTINCT tree_id, from_id AS parent, to_id AS child FROM ({{relationships}}) WHERE type = 'parent'),
pairs AS (
  SELECT a.tree_id, a.person_id AS a, b.person_id AS b, abs(a.birth_year - b.birth_year) AS gap
  FROM n a JOIN n b ON a.tree_id = b.tree_id AND a.s = b.s AND a.f = b.f AND a.person_id < b.person_id
  WHERE abs(a.birth_year - b.birth_year) <= 1
)
SELECT p.tree_id, p.a AS person_a, p.b AS person_b, p.gap AS year_gap,
       count(DISTINCT CASE WHEN x.parent = y.parent THEN x.parent END) AS shared_parents
FROM pairs p
JOIN e x ON x.tree_id = p.tree_id AND x.child = p.a
JOIN e y ON y.tree_id = p.tree_id AND y.child = p.b
LEFT JOIN n nx ON nx.tree_id = x.tree_id AND nx.person_id = x.parent
LEFT JOIN n ny ON ny.tree_id = y.tree_id AND ny.person_id = y.parent
WHERE x.parent = y.parent OR (nx.s = ny.s AND nx.f = ny.f)
GROUP BY ALL
