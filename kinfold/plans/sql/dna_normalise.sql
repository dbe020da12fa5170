-- One typed row per (kit, batch date, trimmed match name): greatest cM, then latest load.
WITH x AS (
  SELECT kit_id, CAST(batch_date AS DATE) AS batch_date, trim(match_name) AS match_name,
         TRY_CAST(replace(trim(shared_cm), ',', '') AS DOUBLE) AS shared_cm, side, predicted_relationship,
         coalesce(lower(trim(common_ancestor)) = 'yes', false) AS has_common_ancestor, tree_info,
         TRY_CAST(trim(tree_people_count) AS BIGINT) AS tree_people_count, avatar_type, managed_by, loaded_at
  FROM dna_match_batches
  WHERE match_name IS NOT NULL AND trim(match_name) <> ''
)
SELECT kit_id, batch_date, match_name, shared_cm, side, predicted_relationship, has_common_ancestor, tree_info,
       tree_people_count, avatar_type, managed_by
FROM x
QUALIFY row_number() OVER (
  PARTITION BY kit_id, batch_date, match_name
  ORDER BY shared_cm DESC NULLS LAST, loaded_at DESC, coalesce(side, '') DESC,
           coalesce(predicted_relationship, '') DESC, CAST(has_common_ancestor AS VARCHAR) DESC,
           coalesce(tree_info, '') DESC, coalesce(CAST(tree_people_count AS VARCHAR), '') DESC,
           coalesce(avatar_type, '') DESC, coalesce(managed_by, '') DESC) = 1
