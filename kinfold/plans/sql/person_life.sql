-- One row per person with display names and the first birth and death event details.
WITH p AS ({{build_silver_tables}}),
d AS ({{event_details}}),
ev AS ({{generate_events}}),
vit AS (
  SELECT ev.tree_id, ev.record_xref AS person_id, ev.type, d.date_parsed, d.year_parsed, d.date_type, ev.place_raw,
         row_number() OVER (PARTITION BY ev.tree_id, ev.record_xref, ev.type ORDER BY ev.sequence) AS rn
  FROM ev JOIN d ON d.tree_id = ev.tree_id AND d.event_id = ev.event_id
  WHERE ev.type IN ('BIRT', 'DEAT') AND ev.record_xref LIKE '@I%'
)
SELECT p.tree_id, p.person_id, p.given_name,
       nullif(regexp_extract(p.given_name, '^(\S+)', 1), '') AS first_name, p.surname,
       concat_ws(' ', p.given_name, p.surname) AS display_name, p.sex,
       b.date_parsed AS birth_date, b.year_parsed AS birth_year, b.date_type AS birth_date_type, b.place_raw AS birth_place,
       dd.date_parsed AS death_date, dd.year_parsed AS death_year, dd.date_type AS death_date_type, dd.place_raw AS death_place
FROM p
LEFT JOIN vit b ON b.tree_id = p.tree_id AND b.person_id = p.person_id AND b.type = 'BIRT' AND b.rn = 1
LEFT JOIN vit dd ON dd.tree_id = p.tree_id AND dd.person_id = p.person_id AND dd.type = 'DEAT' AND dd.rn = 1
