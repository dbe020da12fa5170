-- One row per fact of the latest, unblocked, parseable and subject-confirmed fact response.
WITH cat AS ({{document_catalog}}),
kept AS (
  SELECT * FROM fact_responses
  QUALIFY row_number() OVER (PARTITION BY file_id, person_id ORDER BY responded_at DESC) = 1
),
b AS (
  SELECT k.*,
         CASE WHEN strpos(response, '{') > 0 AND strpos(response, '}') > 0
              AND length(response) - strpos(reverse(response), '}') + 1 >= strpos(response, '{')
              THEN substr(response, strpos(response, '{'),
                          length(response) - strpos(reverse(response), '}') + 1 - strpos(response, '{') + 1) END AS j
  FROM kept k WHERE NOT blocked AND response IS NOT NULL
),
v AS (
  SELECT * FROM b
  WHERE coalesce(json_valid(j), false)
    AND coalesce(TRY_CAST(json_extract_string(j, '$.subject_confirmed') AS BOOLEAN), true)
),
f AS (SELECT file_id, person_id, unnest(json_extract(j, '$.facts[*]')) AS fact FROM v)
SELECT f.file_id, f.person_id,
       json_extract_string(fact, '$.fact_type') AS fact_type,
       json_extract_string(fact, '$.fact_value') AS fact_value,
       TRY_CAST(json_extract_string(fact, '$.fact_year') AS INTEGER) AS fact_year,
       coalesce(lower(json_extract_string(fact, '$.confidence')), 'medium') AS confidence,
       coalesce(TRY_CAST(json_extract_string(fact, '$.inferred') AS BOOLEAN), false) AS inferred,
       c.raw_type AS doc_type
FROM f LEFT JOIN cat c ON c.file_id = f.file_id
