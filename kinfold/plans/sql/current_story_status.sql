-- Latest edit of each person's story record.
SELECT tree_id, person_id, coalesce(story_written, false) AS story_written, story_title, story_doc_id, story_url,
       published_at, updated_at
FROM story_status
QUALIFY row_number() OVER (PARTITION BY tree_id, person_id
                           ORDER BY updated_at DESC, coalesce(story_written, false) DESC,
                                    story_doc_id DESC NULLS LAST) = 1
