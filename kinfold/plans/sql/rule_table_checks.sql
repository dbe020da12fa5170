-- Actions that the user's rules name but don't define, and category weights that don't add up to 1.
WITH s AS (SELECT tree_id, s.* FROM (SELECT tree_id, unnest(signals) AS s FROM tree_settings) WHERE s.signal_code IS NOT NULL AND s.intent IS NOT NULL),
known AS (SELECT tree_id, a.action_code FROM (SELECT tree_id, unnest(research_actions) AS a FROM tree_settings)),
named AS (SELECT DISTINCT tree_id, intent, signal_code, unnest(actions) AS action_code FROM s),
w AS (SELECT DISTINCT tree_id, intent, category, category_weight FROM s WHERE category IS NOT NULL AND category_weight IS NOT NULL),
sums AS (
  SELECT i.tree_id, i.intent, coalesce(sum(w.category_weight), 0) AS total
  FROM (SELECT DISTINCT tree_id, intent FROM s) i LEFT JOIN w USING (tree_id, intent) GROUP BY ALL
)
SELECT tree_id, 'unknown_action' AS fault, intent, signal_code, action_code, CAST(NULL AS DOUBLE) AS weight_sum
FROM named n WHERE action_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.tree_id = n.tree_id AND k.action_code = n.action_code)
UNION ALL
SELECT tree_id, 'weight_sum', intent, NULL, NULL, total FROM sums WHERE abs(total - 1) > 0.001
