-- Training part floor(0.65 N), validation part the rest.
WITH manifest AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), total AS (SELECT count(*) AS n FROM manifest)
SELECT 'train' AS split, CAST(floor(0.65::DOUBLE * n) AS BIGINT) AS n FROM total
UNION ALL
SELECT 'valid', n - CAST(floor(0.65::DOUBLE * n) AS BIGINT) FROM total
