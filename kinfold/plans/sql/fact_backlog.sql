-- Non-empty transcript pages of confidently matched files with no extracted facts yet, text cut to 4,000 characters.
WITH RECURSIVE tr AS ({{transcribe_documents}}),
m AS ({{match_documents}}),
f AS ({{extract_transcript_facts}})
SELECT tr.tree_id, tr.file_id, tr.page_number, m.person_id, substring(tr.text, 1, 4000) AS text
FROM tr JOIN m ON m.file_id = tr.file_id AND m.confidence IN ('HIGH', 'MEDIUM')
WHERE tr.text IS NOT NULL AND tr.text <> '' AND tr.file_id NOT IN (SELECT file_id FROM f)
