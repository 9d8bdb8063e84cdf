-- Per-row cross-entropy and the run's class weight for the row's label.
SELECT s.run_id, s.epoch, s.phase, s.batch_id, s.file_id, s.label,
       CASE WHEN label IN (0, 1) AND NOT (len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) > 0)
                 THEN list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
                      - logits[label + 1] END AS loss,
       CASE WHEN label IS NULL THEN NULL
                 WHEN c.class_weights IS NULL THEN 1.0
                 WHEN label < 0 THEN NULL
                 ELSE c.class_weights[label + 1] END AS weight
FROM scored_rows s LEFT JOIN run_configs c ON s.run_id = c.run_id
