-- Restart epoch and carried accuracy of every configured run from its latest checkpoint.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, step DESC, path DESC) AS rn
    FROM checkpoints
  ) WHERE rn = 1
)
SELECT r.run_id,
       CAST(CASE WHEN l.path IS NULL THEN 0 ELSE coalesce(l.epoch, 0) + 1 END AS INTEGER) AS start_epoch,
       CASE WHEN l.path IS NULL THEN 0.0 ELSE coalesce(l.best_acc, 0.0) END AS best_acc,
       l.path, l.has_scheduler
FROM run_configs r LEFT JOIN latest l ON r.run_id = l.run_id
