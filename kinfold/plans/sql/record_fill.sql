-- The id of the latest record line at or before each parsed line.
WITH lines AS ({{ingest_lines}})
SELECT file_id, line_no, level, tag, xref_id,
       last_value(xref_id IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY line_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_xref
FROM lines
