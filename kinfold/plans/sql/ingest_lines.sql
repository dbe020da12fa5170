-- Export lines split on spaces into level, optional @xref@, tag and value.
WITH files AS (
  SELECT file_id, any_value(tree_id) AS tree_id, any_value(file_name) AS file_name, any_value(synced_at) AS synced_at
  FROM export_manifest GROUP BY file_id
),
cleaned AS (
  SELECT file_id, line_no,
         regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '[ \t\r\n\f\v]+$', '') AS t
  FROM export_lines
),
tokens AS (
  SELECT c.*, string_split(t, ' ') AS parts FROM cleaned c WHERE t <> ''
),
shaped AS (
  SELECT *,
         parts[1] AS tok1,
         parts[2] AS tok2,
         (len(parts) >= 2 AND length(parts[2]) >= 2 AND parts[2][1] = '@' AND parts[2][-1] = '@') AS has_xref
  FROM tokens
),
parsed AS (
  SELECT *,
         CASE WHEN has_xref THEN parts[3] ELSE tok2 END AS tag0,
         CASE WHEN has_xref THEN length(tok1) + 1 + length(tok2) + 1 + length(coalesce(parts[3], '')) + 2
              ELSE length(tok1) + 1 + length(coalesce(tok2, '')) + 2 END AS value_start
  FROM shaped
)
SELECT p.file_id AS file_id, f.tree_id, p.line_no,
       CASE WHEN ok THEN CAST(tok1 AS INTEGER) END AS level,
       CASE WHEN ok AND has_xref THEN tok2 END AS xref_id,
       CASE WHEN ok THEN tag0 END AS tag,
       CASE WHEN ok AND length(t) >= value_start THEN substr(t, value_start) END AS value,
       NOT ok AS malformed,
       f.file_name, f.synced_at
FROM (SELECT *, (regexp_full_match(tok1, '[0-9]+') AND tag0 IS NOT NULL AND tag0 <> '') AS ok FROM parsed) p
JOIN files f ON f.file_id = p.file_id
