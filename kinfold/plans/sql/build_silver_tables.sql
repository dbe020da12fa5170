-- People: first NAME with its first GIVN and SURN, greatest SEX, NSFX, DSCR and NOTE, and the split name.
WITH h AS ({{enrich_export_lines}}),
latest AS ({{latest_export}}),
t AS (SELECT h.*, l.tree_id FROM h JOIN latest l ON l.file_id = h.file_id),
indi AS (
  SELECT tree_id, file_id, record_xref AS person_id,
         arg_min(CASE WHEN level = 1 AND tag = 'NAME' THEN line_no END, CASE WHEN level = 1 AND tag = 'NAME' THEN line_no END) AS name_line,
         max(CASE WHEN level = 1 AND tag = 'SEX' THEN value END) AS sex,
         max(CASE WHEN level = 1 AND tag = 'NSFX' THEN value END) AS suffix,
         max(CASE WHEN level = 1 AND tag = 'DSCR' THEN value END) AS description,
         max(CASE WHEN level = 1 AND tag = 'NOTE' THEN full_text END) AS note
  FROM t WHERE record_xref LIKE '@I%'
  GROUP BY tree_id, file_id, record_xref
  HAVING bool_or(level = 0 AND tag = 'INDI')
),
named AS (
  SELECT i.*, n.value AS name_raw,
         (SELECT arg_min(c.value, c.line_no) FROM t c WHERE c.file_id = i.file_id AND c.parent_line_no = i.name_line AND c.tag = 'GIVN') AS given_name_raw,
         (SELECT arg_min(c.value, c.line_no) FROM t c WHERE c.file_id = i.file_id AND c.parent_line_no = i.name_line AND c.tag = 'SURN') AS surname_raw
  FROM indi i LEFT JOIN t n ON n.file_id = i.file_id AND n.line_no = i.name_line
)
SELECT tree_id, person_id, name_raw, given_name_raw, surname_raw,
       CASE WHEN name_raw IS NULL THEN NULL ELSE nullif(trim(CASE WHEN regexp_matches(name_raw, '/[^/]*/') THEN regexp_replace(name_raw, '/[^/]*/', '') ELSE name_raw END), '') END AS given_name,
       CASE WHEN name_raw IS NULL THEN NULL ELSE nullif(trim(regexp_extract(name_raw, '/([^/]*)/', 1)), '') END AS surname,
       sex, suffix, description, note
FROM named
