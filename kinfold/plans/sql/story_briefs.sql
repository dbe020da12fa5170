-- Family, timeline and transcribed documents of everyone whose story isn't written.
WITH l AS ({{person_life}}), s AS ({{current_story_status}}), r AS ({{relationships}}), t AS ({{materialise_person_timeline}}),
d AS ({{event_details}}), c AS ({{event_citations}}), m AS ({{match_documents}}), tr AS ({{transcribe_documents}}),
pa AS (SELECT tree_id, to_id AS person_id, list_sort(list(DISTINCT from_id)) AS ids FROM r WHERE type = 'parent' GROUP BY ALL),
ch AS (SELECT tree_id, from_id AS person_id, list_sort(list(DISTINCT to_id)) AS ids FROM r WHERE type = 'parent' GROUP BY ALL),
sp AS (
  SELECT tree_id, person_id, list_sort(list(DISTINCT other)) AS ids FROM (
    SELECT tree_id, from_id AS person_id, to_id AS other FROM r WHERE type = 'spouse'
    UNION ALL SELECT tree_id, to_id, from_id FROM r WHERE type = 'spouse') GROUP BY ALL
),
n AS (SELECT tree_id, event_id, count(*) AS sources FROM c GROUP BY ALL),
ev AS (
  SELECT t.tree_id, t.person_id, list(row(t.type, t.role, year(t.date_parsed), t.age, d.place_raw, coalesce(n.sources, 0)) ORDER BY t.sequence) AS events
  FROM t JOIN d ON d.tree_id = t.tree_id AND d.event_id = t.event_id LEFT JOIN n ON n.tree_id = t.tree_id AND n.event_id = t.event_id
  GROUP BY ALL
),
f AS (SELECT file_id, any_value(doc_type) AS doc_type, any_value(year) AS year, list(text ORDER BY page_number) AS pages FROM tr GROUP BY file_id),
doc AS (
  SELECT m.tree_id, m.person_id, list(row(f.file_id, f.doc_type, f.year, f.pages) ORDER BY f.file_id) AS documents
  FROM m JOIN f ON f.file_id = m.file_id WHERE m.confidence IN ('HIGH', 'MEDIUM') GROUP BY ALL
)
SELECT l.tree_id, l.person_id, l.display_name, coalesce(pa.ids, []) AS parents, coalesce(sp.ids, []) AS spouses, coalesce(ch.ids, []) AS children,
       coalesce(ev.events, []) AS events, coalesce(doc.documents, []) AS documents
FROM l LEFT JOIN pa USING (tree_id, person_id) LEFT JOIN sp USING (tree_id, person_id) LEFT JOIN ch USING (tree_id, person_id)
LEFT JOIN ev USING (tree_id, person_id) LEFT JOIN doc USING (tree_id, person_id)
WHERE NOT EXISTS (FROM s WHERE s.tree_id = l.tree_id AND s.person_id = l.person_id AND s.story_written)
