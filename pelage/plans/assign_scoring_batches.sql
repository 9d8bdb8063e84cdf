-- Unlabelled images in file_id order, cut into batches of 512.
WITH manifest AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         -1 AS label
  FROM image_files
  WHERE folder = 'test' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
)
SELECT file_id, CAST((row_number() OVER (ORDER BY file_id) - 1) // 512 AS BIGINT) AS batch_id
FROM manifest
