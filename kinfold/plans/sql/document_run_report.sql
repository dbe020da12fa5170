-- Files, pages, tokens and page confidence counts per tree, folder and run status.
WITH lg AS ({{document_run_log}}),
tr AS ({{transcribe_documents}}),
t AS (
  SELECT file_id, count(*) FILTER (WHERE confidence = 'high') AS high_pages,
         count(*) FILTER (WHERE confidence = 'medium') AS medium_pages,
         count(*) FILTER (WHERE confidence = 'low') AS low_pages,
         count(*) FILTER (WHERE needs_review) AS review_pages
  FROM tr GROUP BY ALL
)
SELECT lg.tree_id, lg.folder, lg.status, count(*) AS files, CAST(sum(lg.page_count) AS BIGINT) AS pages,
       CAST(sum(lg.total_tokens) AS BIGINT) AS total_tokens,
       CAST(coalesce(sum(t.high_pages), 0) AS BIGINT) AS high_pages, CAST(coalesce(sum(t.medium_pages), 0) AS BIGINT) AS medium_pages,
       CAST(coalesce(sum(t.low_pages), 0) AS BIGINT) AS low_pages, CAST(coalesce(sum(t.review_pages), 0) AS BIGINT) AS review_pages
FROM lg LEFT JOIN t ON t.file_id = lg.file_id
GROUP BY lg.tree_id, lg.folder, lg.status
