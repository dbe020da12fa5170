-- Distinct source titles of each tree with the category of the user's title table.
WITH s AS ({{generate_sources}}),
e AS (
  SELECT tree_id, t.source_title, min(t.category) AS category FROM (SELECT tree_id, unnest(source_titles) AS t FROM tree_settings)
  WHERE t.source_title IS NOT NULL AND t.category IS NOT NULL GROUP BY ALL
),
c AS (SELECT tree_id, source_xref FROM ({{event_citations}}) UNION ALL SELECT tree_id, source_xref FROM ({{person_citations}}))
SELECT s.tree_id, s.title AS source_title, coalesce(e.category, 'OTHER') AS category, e.category IS NOT NULL AS mapped,
       count(DISTINCT s.source_xref) AS sources, count(c.source_xref) AS citations
FROM s LEFT JOIN e ON e.tree_id = s.tree_id AND e.source_title = s.title
LEFT JOIN c ON c.tree_id = s.tree_id AND c.source_xref = s.source_xref
GROUP BY ALL
