-- Score changes and newly written stories of each planned week's branch, between the snapshots around the week.
WITH h AS (SELECT DISTINCT * FROM score_history),
w AS (
  SELECT row_number() OVER () AS n, tree_id, week_start, coalesce(mode_override, mode) AS mode, coalesce(branch_override, branch_id) AS branch_id, skipped,
         (SELECT max(snapshot_date) FROM h WHERE h.tree_id = p.tree_id AND h.snapshot_date <= p.week_start) AS before_date,
         (SELECT min(snapshot_date) FROM h WHERE h.tree_id = p.tree_id AND h.snapshot_date >= p.week_start + 7) AS after_date
  FROM week_plan p
)
SELECT w.tree_id, w.week_start, w.mode, w.branch_id, w.skipped, w.before_date, w.after_date,
       CASE WHEN w.before_date IS NOT NULL THEN count(a.person_id) END AS people,
       avg(z.completeness_score - a.completeness_score) AS completeness_change,
       avg(z.evidence_score - a.evidence_score) AS evidence_change, avg(z.overall_score - a.overall_score) AS overall_change,
       CASE WHEN w.before_date IS NOT NULL AND w.after_date IS NOT NULL
            THEN count(*) FILTER (z.story_written AND a.person_id IS NOT NULL AND a.story_written IS NOT TRUE) END AS newly_written
FROM w LEFT JOIN h a ON a.tree_id = w.tree_id AND a.snapshot_date = w.before_date AND a.branch_id = w.branch_id
LEFT JOIN h z ON z.tree_id = w.tree_id AND z.snapshot_date = w.after_date AND z.person_id = a.person_id
GROUP BY w.n, w.tree_id, w.week_start, w.mode, w.branch_id, w.skipped, w.before_date, w.after_date
