-- Weighted mean loss, size and correct count per batch of distinct usable rows.
WITH rows AS (
  SELECT s.run_id, s.epoch, s.phase, s.batch_id, s.label,
         CASE WHEN label IN (0, 1) AND NOT (len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) > 0)
                 THEN list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
                      - logits[label + 1] END AS l,
         CASE WHEN label IS NULL THEN NULL
                 WHEN c.class_weights IS NULL THEN 1.0
                 WHEN label < 0 THEN NULL
                 ELSE c.class_weights[label + 1] END AS w,
         CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS prediction
  FROM (SELECT DISTINCT * FROM scored_rows) s LEFT JOIN run_configs c ON s.run_id = c.run_id
  WHERE s.label IN (0, 1) AND len(s.logits) = 2
    AND NOT len(list_filter(s.logits, lambda z: z IS NULL OR isnan(z))) > 0
), batches AS (
  SELECT run_id, epoch, phase, batch_id, count(*) AS n, sum(w) AS weight_sum,
         sum(w * l) / sum(w) AS loss, count(*) FILTER (WHERE prediction = label) AS correct
  FROM rows GROUP BY run_id, epoch, phase, batch_id
)
SELECT run_id, epoch, phase, batch_id, n, weight_sum, loss, correct FROM batches
