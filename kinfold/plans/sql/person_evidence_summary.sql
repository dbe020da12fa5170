-- Per participant: events, distinct sources, citations per event and sourced family events.
WITH pa AS ({{event_participants}}),
ec AS ({{event_citations}}),
ev AS ({{generate_events}}),
cites AS (SELECT tree_id, event_id, count(*) AS n FROM ec GROUP BY ALL),
pe AS (SELECT DISTINCT tree_id, person_id, event_id FROM pa),
base AS (
  SELECT pe.tree_id, pe.person_id, count(*) AS total_facts, sum(coalesce(c.n, 0)) AS citations
  FROM pe LEFT JOIN cites c ON c.tree_id = pe.tree_id AND c.event_id = pe.event_id GROUP BY ALL
),
srcs AS (
  SELECT pe.tree_id, pe.person_id, count(DISTINCT ec.source_xref) AS total_sources
  FROM pe LEFT JOIN ec ON ec.tree_id = pe.tree_id AND ec.event_id = pe.event_id GROUP BY ALL
),
fam AS (
  SELECT DISTINCT pa.tree_id, pa.person_id, pa.event_id, e.type
  FROM pa JOIN ev e ON e.tree_id = pa.tree_id AND e.event_id = pa.event_id
  WHERE e.type = 'MARR' OR (e.type = 'BIRT' AND pa.role IN ('father', 'mother'))
),
famc AS (
  SELECT f.tree_id, f.person_id,
         count(DISTINCT f.event_id) FILTER (WHERE f.type = 'MARR') AS marriage_events,
         count(DISTINCT f.event_id) FILTER (WHERE f.type = 'BIRT') AS child_events,
         count(DISTINCT f.event_id) FILTER (WHERE c.n IS NOT NULL) AS sourced_family_events
  FROM fam f LEFT JOIN cites c ON c.tree_id = f.tree_id AND c.event_id = f.event_id GROUP BY ALL
)
SELECT b.tree_id, b.person_id, b.total_facts, s.total_sources, CAST(b.citations AS DOUBLE) / b.total_facts AS avg_sources_per_fact,
       coalesce(f.marriage_events, 0) AS marriage_events, coalesce(f.child_events, 0) AS child_events,
       coalesce(f.marriage_events, 0) + coalesce(f.child_events, 0) AS family_events,
       coalesce(f.sourced_family_events, 0) AS sourced_family_events
FROM base b JOIN srcs s ON s.tree_id = b.tree_id AND s.person_id = b.person_id
LEFT JOIN famc f ON f.tree_id = b.tree_id AND f.person_id = b.person_id
