-- The ten records with most lines in each tree's newest export.
WITH latest AS ({{latest_export}}),
filled AS ({{record_fill}}),
counts AS (
  SELECT l.tree_id, f.file_id, f.record_xref, count(*) AS lines
  FROM filled f JOIN latest l ON l.file_id = f.file_id
  WHERE f.record_xref IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_id ORDER BY lines DESC, record_xref) AS INTEGER) AS rank FROM counts
) WHERE rank <= 10
