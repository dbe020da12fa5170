-- Surname, forename, year and document type read from each document file name.
WITH f AS (
  SELECT file_id, tree_id, path,
         regexp_extract(path, '([^/]*)$', 1) AS file_name,
         string_split(path, '/')[-2] AS folder
  FROM document_files
),
s AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS stem
  FROM f
),
p AS (SELECT *, string_split(stem, '_') AS parts FROM s),
q AS (
  SELECT *, len(parts) AS n,
         (len(parts) >= 3 AND regexp_full_match(parts[3], '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')) AS has_year
  FROM p
),
r AS (
  SELECT file_id, tree_id, folder, file_name,
         CASE WHEN n >= 3 THEN trim(parts[1]) END AS surname,
         CASE WHEN n >= 3 THEN trim(parts[2]) END AS forename,
         CASE WHEN has_year THEN CAST(substr(parts[3], 1, 4) AS INTEGER) END AS year,
         CASE WHEN n < 3 THEN stem
              WHEN has_year THEN array_to_string(parts[4:], '_')
              ELSE array_to_string(parts[3:], '_') END AS rt
  FROM q
)
SELECT file_id, tree_id, folder, file_name, surname, forename, year,
       CASE WHEN rt = '' OR rt IS NULL THEN 'Unknown' ELSE rt END AS raw_type,
       coalesce(surname <> '' AND forename <> '' AND year IS NOT NULL, false) AS parse_ok
FROM r
