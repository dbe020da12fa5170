-- Given name and surname split at the first pair of slashes of each person's recorded name.
WITH p AS ({{build_silver_tables}})
SELECT tree_id, person_id,
       nullif(trim(CASE WHEN regexp_matches(name_raw, '/[^/]*/') THEN regexp_replace(name_raw, '/[^/]*/', '')
                        ELSE name_raw END), '') AS given_name,
       nullif(trim(regexp_extract(name_raw, '/([^/]*)/', 1)), '') AS surname,
       'as_recorded' AS name_type
FROM p WHERE name_raw IS NOT NULL
