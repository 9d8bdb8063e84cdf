-- Per epoch 0..2, a permutation by the hash of seed 42, purpose 'shuffle', cut into batches of 64.
WITH manifest AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
              ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), epochs AS (SELECT * FROM (VALUES (0), (1), (2)) AS t(epoch)),
hashed AS (
  SELECT m.file_id, e.epoch,
         ('0x' || substr(md5(concat_ws(':', '42', 'shuffle', CAST(e.epoch AS VARCHAR),
                                       CAST(m.file_id AS VARCHAR))), 1, 15))::BIGINT AS h
  FROM manifest m CROSS JOIN epochs e
)
SELECT file_id, epoch,
       CAST((row_number() OVER (PARTITION BY epoch ORDER BY h, file_id) - 1) // 64 AS BIGINT) AS batch_id
FROM hashed
