-- Position of the largest logit (first wins ties), null when a logit is NaN.
WITH p AS (
  SELECT *, CASE WHEN len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) > 0 THEN NULL
                 ELSE CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS prediction
  FROM scored_rows
)
SELECT run_id, epoch, phase, batch_id, file_id, label, prediction, prediction = label AS correct
FROM p
