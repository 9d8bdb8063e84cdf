-- Balanced weights from the sample of sample_exact, classes from the full manifest.
WITH manifest AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), sample AS (
  SELECT label FROM manifest
  ORDER BY ('0x' || substr(md5(concat_ws(':', '42', 'sample', CAST(file_id AS VARCHAR))), 1, 15))::BIGINT, file_id
  LIMIT 10000
), counts AS (SELECT label, count(*) AS n FROM sample GROUP BY label)
SELECT label, n,
       (SELECT sum(n) FROM counts)::DOUBLE / ((SELECT count(DISTINCT label) FROM manifest) * n) AS weight
FROM counts
