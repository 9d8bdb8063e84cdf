-- Labelled files with their current vector of the main backbone.
WITH store AS (
  SELECT file_id, backbone, extracted_at, features FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, backbone ORDER BY extracted_at DESC, features ASC) AS rn
    FROM image_features WHERE len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  ) WHERE rn = 1
), labelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1) ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label, folder
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
)
SELECT l.file_id, l.label, s.features
FROM labelled l JOIN store s ON s.file_id = l.file_id AND s.backbone = 'stand_in_r18_pool'
