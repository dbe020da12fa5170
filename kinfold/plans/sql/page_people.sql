-- People who bear the names read on a document's pages, and what they are to the document's subject.
WITH tr AS ({{transcribe_documents}}), l AS ({{person_life}}), al AS ({{person_aliases}}), m AS ({{match_documents}}), r AS ({{relationships}}),
kept AS (SELECT * FROM page_responses QUALIFY row_number() OVER (PARTITION BY file_id, page_index ORDER BY responded_at DESC) = 1),
j AS (
  SELECT tr.tree_id, tr.file_id, tr.page_number, regexp_extract(k.response, '\{.*\}', 0, 's') AS body
  FROM tr JOIN kept k ON k.file_id = tr.file_id AND k.page_index + 1 = tr.page_number
),
raw AS (SELECT tree_id, file_id, page_number, unnest(CAST(json_extract(body, '$.personal_names[*]') AS JSON[])) AS v FROM j WHERE json_valid(body)),
read AS (
  SELECT tree_id, file_id, name, count(DISTINCT page_number) AS pages
  FROM (SELECT *, regexp_replace(lower(nfkd(json_extract_string(v, '$'))), '[^\p{L}\p{N}]', '', 'g') AS name FROM raw WHERE json_type(v) = 'VARCHAR')
  WHERE name <> '' GROUP BY ALL
),
fore AS (SELECT tree_id, person_id, regexp_replace(lower(nfkd(unnest([given_name, first_name]))), '[^\p{L}\p{N}]', '', 'g') AS fore FROM l),
last AS (
  SELECT tree_id, person_id, regexp_replace(lower(nfkd(name)), '[^\p{L}\p{N}]', '', 'g') AS last
  FROM (SELECT tree_id, person_id, surname AS name FROM l UNION ALL SELECT tree_id, person_id, alias FROM al)
),
bear AS (SELECT DISTINCT tree_id, person_id, fore || last AS name FROM fore JOIN last USING (tree_id, person_id) WHERE fore <> '' AND last <> ''),
x AS (
  SELECT read.*, bear.person_id, m.person_id AS subject
  FROM read LEFT JOIN bear ON bear.tree_id = read.tree_id AND bear.name = read.name LEFT JOIN m ON m.file_id = read.file_id
)
SELECT tree_id, file_id, name, person_id, pages,
       CASE WHEN person_id IS NULL OR subject IS NULL THEN NULL WHEN person_id = subject THEN 'subject'
            WHEN EXISTS (FROM r WHERE r.tree_id = x.tree_id AND r.type = 'spouse' AND r.from_id = x.subject AND r.to_id = x.person_id)
              OR EXISTS (FROM r WHERE r.tree_id = x.tree_id AND r.type = 'spouse' AND r.to_id = x.subject AND r.from_id = x.person_id) THEN 'spouse'
            WHEN EXISTS (FROM r WHERE r.tree_id = x.tree_id AND r.type = 'parent' AND r.to_id = x.subject AND r.from_id = x.person_id) THEN 'parent'
            WHEN EXISTS (FROM r WHERE r.tree_id = x.tree_id AND r.type = 'parent' AND r.from_id = x.subject AND r.to_id = x.person_id) THEN 'child'
            WHEN EXISTS (FROM r a JOIN r b ON a.tree_id = b.tree_id AND a.from_id = b.from_id
                         WHERE a.tree_id = x.tree_id AND a.type = 'parent' AND b.type = 'parent' AND a.to_id = x.subject AND b.to_id = x.person_id) THEN 'sibling'
            ELSE 'other' END AS relation
FROM x
