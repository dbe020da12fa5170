-- Canonical places and the wider places their names imply, with parish, county, country, parent and events.
WITH RECURSIVE canon AS (SELECT DISTINCT tree_id, canonical_id, preferred_name FROM ({{create_canonical_places}}) WHERE canonical_id IS NOT NULL),
split AS (
  SELECT tree_id, canonical_id, preferred_name, list_filter(string_split(preferred_name, ', '), lambda t: regexp_matches(t, '[\p{L}\p{N}]')) AS toks FROM canon
),
wider AS (SELECT DISTINCT tree_id, array_to_string(toks[i:], ', ') AS name FROM split, unnest(range(2, len(toks) + 1)) AS u(i)),
named AS (
  SELECT tree_id, canonical_id AS place_id, preferred_name AS name, false AS implied FROM canon
  UNION ALL
  SELECT tree_id, sha256(trim(regexp_replace(regexp_replace(lower(name), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', ' ', 'g'))), name, true FROM wider
),
one AS (
  SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY tree_id, place_id ORDER BY implied, name) AS rn FROM named) WHERE rn = 1
),
parts AS (
  SELECT *, CASE lower(toks[-1]) WHEN 'england' THEN 'England' WHEN 'scotland' THEN 'Scotland' WHEN 'wales' THEN 'Wales'
    WHEN 'ireland' THEN 'Ireland' WHEN 'eire' THEN 'Ireland' WHEN 'uk' THEN 'United Kingdom' WHEN 'u.k.' THEN 'United Kingdom'
    WHEN 'united kingdom' THEN 'United Kingdom' WHEN 'usa' THEN 'United States' WHEN 'united states' THEN 'United States'
    WHEN 'canada' THEN 'Canada' WHEN 'australia' THEN 'Australia' END AS country
  FROM (SELECT *, list_filter(string_split(name, ', '), lambda t: regexp_matches(t, '[\p{L}\p{N}]')) AS toks FROM one)
),
rest AS (SELECT *, CASE WHEN country IS NULL THEN toks ELSE toks[:-2] END AS rest FROM parts),
rows AS (
  SELECT tree_id, place_id, name, implied, country,
         CASE WHEN country IS NULL AND len(rest) = 1 THEN rest[1] ELSE rest[-2] END AS parish,
         CASE WHEN NOT (country IS NULL AND len(rest) = 1) THEN rest[-1] END AS county,
         CASE WHEN len(toks) > 1 THEN sha256(trim(regexp_replace(regexp_replace(lower(array_to_string(toks[2:], ', ')), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', ' ', 'g'))) END AS parent_id
  FROM rest
),
placed AS (
  SELECT c.tree_id, c.canonical_id AS place_id, count(*) AS events
  FROM ({{event_place_link}}) l JOIN ({{create_canonical_places}}) c USING (tree_id, variant_id) GROUP BY ALL
),
up AS (
  SELECT tree_id, place_id AS below, place_id FROM rows
  UNION ALL
  SELECT up.tree_id, up.below, r.parent_id FROM up JOIN rows r USING (tree_id, place_id) WHERE r.parent_id IS NOT NULL
),
within AS (SELECT up.tree_id, up.place_id, sum(placed.events) AS n FROM up JOIN placed ON placed.tree_id = up.tree_id AND placed.place_id = up.below GROUP BY ALL)
SELECT r.tree_id, r.place_id, r.name, r.implied,
       trim(regexp_replace(regexp_replace(lower(r.parish), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', ' ', 'g')) AS parish,
       trim(regexp_replace(regexp_replace(lower(r.county), '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', ' ', 'g')) AS county,
       r.country, r.parent_id, coalesce(placed.events, 0) AS events, CAST(coalesce(w.n, 0) AS BIGINT) AS events_within
FROM rows r LEFT JOIN placed USING (tree_id, place_id) LEFT JOIN within w USING (tree_id, place_id)
