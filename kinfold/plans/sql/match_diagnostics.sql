-- Why each transcribed document without a match matched nobody.
WITH RECURSIVE tr AS ({{transcribe_documents}}),
m AS ({{match_documents}}),
pl AS ({{person_life}}),
al AS ({{person_aliases}}),
docs AS (
  SELECT DISTINCT file_id, tree_id, lower(trim(surname)) AS sk,
         trim(regexp_replace(lower(trim(forename)), '\s*[\(\[]?\b(jr|sr|jnr|snr)\b\.?[\)\]]?\s*$', '')) AS fk
  FROM tr WHERE file_id NOT IN (SELECT file_id FROM m)
),
people AS (
  SELECT tree_id, person_id, lower(trim(surname)) AS sk,
         trim(regexp_replace(lower(trim(given_name)), '\s*[\(\[]?\b(jr|sr|jnr|snr)\b\.?[\)\]]?\s*$', '')) AS fk, false AS via_alias
  FROM pl
  UNION ALL
  SELECT a.tree_id, a.person_id, lower(trim(a.alias)),
         trim(regexp_replace(lower(trim(p.given_name)), '\s*[\(\[]?\b(jr|sr|jnr|snr)\b\.?[\)\]]?\s*$', '')), true
  FROM al a JOIN pl p ON p.tree_id = a.tree_id AND p.person_id = a.person_id
),
hits AS (
  SELECT d.tree_id, d.file_id, p.person_id, p.via_alias,
         coalesce(p.fk <> '' AND (d.fk = p.fk OR d.fk = string_split_regex(p.fk, '\s+')[1] OR p.fk = string_split_regex(d.fk, '\s+')[1]), false) AS fore_ok
  FROM docs d LEFT JOIN people p ON p.tree_id = d.tree_id AND p.sk = d.sk AND p.sk <> ''
),
g AS (
  SELECT tree_id, file_id,
         count(DISTINCT person_id) FILTER (WHERE NOT via_alias) AS surname_hits,
         count(DISTINCT person_id) FILTER (WHERE via_alias) AS alias_hits,
         count(DISTINCT person_id) FILTER (WHERE fore_ok) AS name_hits,
         count(DISTINCT person_id) FILTER (WHERE fore_ok AND NOT via_alias) AS direct_hits
  FROM hits GROUP BY ALL
)
SELECT tree_id, file_id, surname_hits, alias_hits, name_hits,
       CASE WHEN surname_hits = 0 AND alias_hits = 0 THEN 'SURNAME_NOT_IN_TREE'
            WHEN name_hits = 0 THEN 'FORENAME_NOT_MATCHED'
            WHEN direct_hits > 0 THEN 'YEAR_FILTER_ELIMINATED'
            WHEN name_hits > 0 THEN 'YEAR_FILTER_ELIMINATED_ALIAS' ELSE 'UNKNOWN' END AS reason
FROM g
