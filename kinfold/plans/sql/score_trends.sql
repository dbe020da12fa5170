-- People and scores of each branch and date, and changes of the same people since the tree's date before.
WITH h AS (SELECT DISTINCT * FROM score_history),
d AS (SELECT *, lag(snapshot_date) OVER (PARTITION BY tree_id ORDER BY snapshot_date) AS previous_date FROM (SELECT DISTINCT tree_id, snapshot_date FROM h))
SELECT h.tree_id, h.branch_id, h.snapshot_date, d.previous_date, count(*) AS people,
       avg(h.completeness_score) AS mean_completeness, avg(h.evidence_score) AS mean_evidence, avg(h.overall_score) AS mean_overall,
       avg(h.overall_score - b.overall_score) AS overall_change,
       CASE WHEN d.previous_date IS NOT NULL THEN count(*) FILTER (b.person_id IS NULL) END AS joined,
       CASE WHEN d.previous_date IS NOT NULL THEN count(*) FILTER (h.story_written AND b.story_written IS NOT TRUE) END AS newly_written
FROM h JOIN d USING (tree_id, snapshot_date)
LEFT JOIN h b ON b.tree_id = h.tree_id AND b.person_id = h.person_id AND b.snapshot_date = d.previous_date
GROUP BY h.tree_id, h.branch_id, h.snapshot_date, d.previous_date
