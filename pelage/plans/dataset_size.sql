-- Sizes of both manifests; an empty folder gives 0.
WITH labelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), unlabelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         -1 AS label
  FROM image_files
  WHERE folder = 'test' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
)
SELECT 'labelled' AS dataset, (SELECT count(*) FROM labelled) AS n
UNION ALL
SELECT 'unlabelled', (SELECT count(*) FROM unlabelled)
