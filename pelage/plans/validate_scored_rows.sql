-- Distinct scored rows, how often each occurs, and its first problem.
SELECT run_id, epoch, phase, batch_id, file_id, scored_at, count(*) AS copies,
       CASE WHEN label IS NULL THEN 'label_missing'
            WHEN label NOT IN (0, 1) THEN 'label_unknown'
            WHEN len(logits) <> 2 THEN 'logits_count'
            WHEN len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) > 0 THEN 'logits_nan' END AS problem
FROM scored_rows
GROUP BY run_id, epoch, phase, batch_id, file_id, label, logits, scored_at
