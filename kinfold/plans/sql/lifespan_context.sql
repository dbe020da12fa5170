-- Dated span of each person's timeline and the assumed end of life (as of 2026-03-08).
WITH tl AS ({{materialise_person_timeline}}),
pl AS ({{person_life}}),
a AS (
  SELECT tree_id, person_id, CAST(min(year(date_parsed)) AS INTEGER) AS first_year,
         CAST(max(year(date_parsed)) AS INTEGER) AS last_year, max(age) AS max_age, count(*) AS dated_events
  FROM tl WHERE date_parsed IS NOT NULL GROUP BY ALL
),
e AS (
  SELECT a.*, pl.birth_year, pl.death_year,
         CAST(coalesce(pl.death_year, least(pl.birth_year + 80, 2026), 2026) AS INTEGER) AS end_year
  FROM a JOIN pl ON pl.tree_id = a.tree_id AND pl.person_id = a.person_id
)
SELECT tree_id, person_id, birth_year, death_year, first_year, last_year, max_age, dated_events, end_year,
       CAST(end_year - first_year + 1 AS INTEGER) AS span
FROM e
