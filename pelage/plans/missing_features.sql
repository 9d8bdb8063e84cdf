-- Manifest files with no valid vector of the main backbone: absent or only invalid rows.
WITH labelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1) ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label, folder
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), unlabelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1) ELSE file_name END AS id,
         -1 AS label, folder
  FROM image_files
  WHERE folder = 'test' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), manifests AS (
  SELECT file_id, folder, path FROM labelled UNION ALL SELECT file_id, folder, path FROM unlabelled
), per_file AS (
  SELECT file_id, bool_or(coalesce(len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0, false)) AS any_valid
  FROM image_features WHERE backbone = 'stand_in_r18_pool' GROUP BY file_id
)
SELECT m.file_id, m.folder, m.path, CASE WHEN p.any_valid IS NULL THEN 'absent' ELSE 'invalid' END AS reason
FROM manifests m LEFT JOIN per_file p ON p.file_id = m.file_id
WHERE p.any_valid IS NULL OR NOT p.any_valid
