-- After the whole stream: both manifests, one row per path, with their folder.
SELECT path, file_id, folder, file_name,
       CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1)
            ELSE file_name END AS id,
       CASE WHEN folder = 'train' THEN CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END
            ELSE -1 END AS label
FROM image_files
WHERE folder IN ('train', 'test') AND NOT is_dir
  AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
