-- Events with their parsed date, one point date, its year and the country named by the last token of their place.
WITH ev AS ({{generate_events}}),
d AS ({{parse_event_dates}}),
pt AS (
  SELECT DISTINCT tree_id, place_raw,
         lower(list_filter(list_transform(string_split_regex(regexp_replace(place_raw, '\s+', ' ', 'g'), '[,;/]'), lambda t: trim(t)), lambda t: t <> '')[-1]) AS last_token
  FROM ev WHERE place_raw IS NOT NULL
),
v AS (
  SELECT tree_id, place_raw,
         CASE last_token
           WHEN 'england' THEN 'England' WHEN 'scotland' THEN 'Scotland' WHEN 'wales' THEN 'Wales'
           WHEN 'ireland' THEN 'Ireland' WHEN 'eire' THEN 'Ireland' WHEN 'uk' THEN 'United Kingdom'
           WHEN 'u.k.' THEN 'United Kingdom' WHEN 'united kingdom' THEN 'United Kingdom'
           WHEN 'usa' THEN 'United States' WHEN 'united states' THEN 'United States'
           WHEN 'canada' THEN 'Canada' WHEN 'australia' THEN 'Australia' END AS country
  FROM pt
),
x AS (
  SELECT e.tree_id, e.event_id, e.record_xref, e.type, e.subtype, e.value, e.place_raw, e.date_raw,
         d.date_type, d.date_start, d.date_end, v.country AS country_inferred,
         CASE WHEN d.date_start IS NULL OR d.date_start = DATE '0001-01-01' THEN NULL ELSE d.date_start END AS s,
         CASE WHEN d.date_end IS NULL OR d.date_end = DATE '9999-12-31' THEN NULL ELSE d.date_end END AS e
  FROM ev e
  LEFT JOIN d ON d.tree_id = e.tree_id AND d.event_id = e.event_id
  LEFT JOIN v ON v.tree_id = e.tree_id AND v.place_raw = e.place_raw
),
p AS (
  SELECT *, CASE WHEN date_type = 'BEF' THEN date_end
                 WHEN date_type IN ('ABT', 'RANGE') THEN
                   CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s + CAST(floor((e - s) / 2) AS INTEGER)
                        ELSE coalesce(s, e) END
                 ELSE date_start END AS date_parsed
  FROM x
)
SELECT tree_id, event_id, record_xref, type, subtype, value, place_raw, date_raw, date_type, date_parsed,
       CAST(year(date_parsed) AS INTEGER) AS year_parsed, country_inferred
FROM p
