-- Census years each person should appear in, and those without a residence or census event that year.
WITH lc AS ({{lifespan_context}}),
tl AS ({{materialise_person_timeline}}),
yrs AS (SELECT unnest([1841, 1851, 1861, 1871, 1881, 1891, 1901, 1911, 1921, 1939]) AS y),
ex AS (
  SELECT lc.tree_id, lc.person_id, yrs.y FROM lc JOIN yrs ON lc.birth_year < yrs.y AND yrs.y <= lc.end_year
),
pres AS (
  SELECT DISTINCT tree_id, person_id, CAST(year(date_parsed) AS INTEGER) AS y FROM tl WHERE type IN ('RESI', 'CENS') AND date_parsed IS NOT NULL
),
agg AS (
  SELECT ex.tree_id, ex.person_id,
         list(ex.y ORDER BY ex.y) AS expected,
         coalesce(list(ex.y ORDER BY ex.y) FILTER (WHERE p.y IS NULL), []) AS missing
  FROM ex LEFT JOIN pres p ON p.tree_id = ex.tree_id AND p.person_id = ex.person_id AND p.y = ex.y
  GROUP BY ALL
)
SELECT lc.tree_id, lc.person_id, CAST(coalesce(agg.expected, []) AS INTEGER[]) AS expected,
       CAST(coalesce(agg.missing, []) AS INTEGER[]) AS missing, CAST(len(coalesce(agg.missing, [])) AS INTEGER) AS missing_count
FROM lc LEFT JOIN agg ON agg.tree_id = lc.tree_id AND agg.person_id = lc.person_id
