-- A coin per labelled file and epoch 0..2 from the hash of seed 42, purpose 'flip'.
WITH labelled AS (
  SELECT file_id, path, folder FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), epochs AS (SELECT * FROM (VALUES (0), (1), (2)) AS t(epoch))
SELECT l.file_id, e.epoch,
       ('0x' || substr(md5(concat_ws(':', '42', 'flip', CAST(e.epoch AS VARCHAR), CAST(l.file_id AS VARCHAR))), 1, 15))::BIGINT
         < 576460752303423488 AS flipped
FROM labelled l CROSS JOIN epochs e
