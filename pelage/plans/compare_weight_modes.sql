-- Mean recall of each class over runs, by the runs' weight mode; a run counts by its last epoch.
WITH usable AS (
  SELECT DISTINCT * FROM scored_rows
  WHERE phase = 'valid' AND label IN (0, 1) AND len(logits) = 2
    AND len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) = 0
), last AS (
  SELECT run_id, max(epoch) AS epoch FROM usable GROUP BY run_id
), recalls AS (
  SELECT run_id, avg(CASE WHEN label = 0 THEN CAST(logits[1] >= logits[2] AS INTEGER) END) AS cat,
         avg(CASE WHEN label = 1 THEN CAST(logits[2] > logits[1] AS INTEGER) END) AS dog
  FROM usable JOIN last USING (run_id, epoch) GROUP BY run_id
)
SELECT weight_mode, count(*) AS n_runs, avg(cat) AS recall_cat, avg(dog) AS recall_dog,
       (avg(cat) + avg(dog)) / 2 AS balanced_accuracy
FROM recalls LEFT JOIN run_configs USING (run_id) GROUP BY weight_mode
