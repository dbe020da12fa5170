-- Parsed lines of the accepted exports, stamped with the run time (2026-03-08 00:00:00).
WITH l AS ({{ingest_lines}}),
g AS ({{ingest_gate}})
SELECT l.*, TIMESTAMP '2026-03-08 00:00:00' AS ingested_at
FROM l WHERE l.file_id IN (SELECT file_id FROM g WHERE decision = 'accept')
