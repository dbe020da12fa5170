-- MIME type of each document file from its extension.
WITH f AS (
  SELECT file_id, tree_id, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM document_files
),
e AS (SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END AS extension FROM f)
SELECT file_id, tree_id, extension,
       CASE WHEN extension IN ('jpg', 'jpeg') THEN 'image/jpeg' WHEN extension = 'png' THEN 'image/png'
            WHEN extension IN ('tif', 'tiff') THEN 'image/tiff' WHEN extension = 'pdf' THEN 'application/pdf' END AS mime_type,
       extension IN ('jpg', 'jpeg', 'png', 'tif', 'tiff', 'pdf') AND extension IS NOT NULL AS supported
FROM e
