-- People whose surname (or alias) and forename fit each transcribed document's subject.
WITH tr AS ({{transcribe_documents}}),
pl AS ({{person_life}}),
al AS ({{person_aliases}}),
docs AS (
  SELECT DISTINCT file_id, tree_id, lower(trim(surname)) AS sk,
         trim(regexp_replace(lower(trim(forename)), '\s*[\(\[]?\b(jr|sr|jnr|snr)\b\.?[\)\]]?\s*$', '')) AS fk
  FROM tr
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
pairs AS (
  SELECT d.tree_id, d.file_id, p.person_id, bool_and(p.via_alias) AS via_alias
  FROM docs d JOIN people p ON p.tree_id = d.tree_id AND p.sk = d.sk
  WHERE p.sk <> '' AND p.fk <> '' AND d.fk IS NOT NULL
    AND (d.fk = p.fk OR d.fk = string_split_regex(p.fk, '\s+')[1] OR p.fk = string_split_regex(d.fk, '\s+')[1])
  GROUP BY ALL
)
SELECT tree_id, file_id, person_id, via_alias, count(*) OVER (PARTITION BY file_id) AS candidate_count FROM pairs
