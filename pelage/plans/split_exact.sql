-- Exact split at ratio 0.65 by the seeded hash of seed 42 and purpose 'split'.
WITH manifest AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), hashed AS (
  SELECT file_id,
         ('0x' || substr(md5(concat_ws(':', '42', 'split', CAST(file_id AS VARCHAR))), 1, 15))::BIGINT AS h
  FROM manifest
), ranked AS (
  SELECT file_id, row_number() OVER (ORDER BY h, file_id) - 1 AS r, count(*) OVER () AS n
  FROM hashed
)
SELECT file_id, CASE WHEN r < floor(0.65::DOUBLE * n) THEN 'train' ELSE 'valid' END AS split
FROM ranked
