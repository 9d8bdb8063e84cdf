-- Entries directly inside the 'train' folder, as stored.
SELECT file_id, file_name, is_dir, length
FROM image_files
WHERE folder = 'train'
