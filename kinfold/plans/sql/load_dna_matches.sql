-- Current match list per kit: first and last batch seen, values of the last, active if in the kit's newest batch.
WITH n AS ({{dna_normalise}}),
span AS (SELECT kit_id, match_name, min(batch_date) AS first_seen, max(batch_date) AS last_seen FROM n GROUP BY ALL),
kit AS (SELECT kit_id, max(batch_date) AS newest FROM n GROUP BY kit_id)
SELECT n.kit_id, n.match_name, n.shared_cm, n.side, n.predicted_relationship, n.has_common_ancestor, n.tree_info,
       n.tree_people_count, n.avatar_type, n.managed_by, s.first_seen, s.last_seen, s.last_seen = k.newest AS active
FROM n JOIN span s ON s.kit_id = n.kit_id AND s.match_name = n.match_name AND n.batch_date = s.last_seen
JOIN kit k ON k.kit_id = n.kit_id
