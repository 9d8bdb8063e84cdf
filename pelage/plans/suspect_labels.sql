-- Mean over runs of the share of an image's validation rows that contradict its name.
WITH manifest AS (
  SELECT file_id, file_name, CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), usable AS (
  SELECT DISTINCT * FROM scored_rows
  WHERE phase = 'valid' AND len(logits) = 2 AND len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) = 0
), shares AS (
  SELECT m.file_id, m.file_name, m.label, u.run_id,
         avg(CAST(CASE WHEN u.logits[2] > u.logits[1] THEN 1 ELSE 0 END <> m.label AS INTEGER)) AS share
  FROM manifest m JOIN usable u USING (file_id) GROUP BY m.file_id, m.file_name, m.label, u.run_id
)
SELECT file_id, file_name, label, count(*) AS n_runs, avg(share) AS error_rate
FROM shares GROUP BY file_id, file_name, label
