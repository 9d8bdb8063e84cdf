-- Epochs before the stop whose accuracy beats the best so far (starting at 0.0).
WITH RECURSIVE merged AS (
  SELECT run_id, epoch, train_loss, train_acc, valid_loss, valid_acc, lr, logged_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, epoch
             ORDER BY logged_at DESC NULLS LAST, valid_acc DESC NULLS LAST, train_acc DESC NULLS LAST,
                      train_loss DESC NULLS LAST, valid_loss DESC NULLS LAST, lr DESC NULLS LAST) AS rn
    FROM run_epochs
  ) WHERE rn = 1
), h AS (
  SELECT m.run_id, m.epoch, m.valid_acc AS score,
         row_number() OVER (PARTITION BY m.run_id ORDER BY m.epoch) AS i,
         coalesce(c.patience, 7) AS patience, coalesce(c.delta, 0.0001) AS delta
  FROM merged m LEFT JOIN run_configs c ON m.run_id = c.run_id
  WHERE m.valid_acc IS NOT NULL
), fold(run_id, i, baseline, counter, stop_epoch, last_epoch) AS (
  SELECT DISTINCT run_id, 0, NULL::DOUBLE, 0, NULL::INTEGER, NULL::INTEGER FROM h
  UNION ALL
  SELECT h.run_id, h.i,
         CASE WHEN NOT isnan(h.score) AND (f.baseline IS NULL OR h.score > f.baseline + h.delta) THEN h.score ELSE f.baseline END,
         CASE WHEN NOT isnan(h.score) AND (f.baseline IS NULL OR h.score > f.baseline + h.delta) THEN 0 ELSE f.counter + 1 END,
         CASE WHEN NOT (NOT isnan(h.score) AND (f.baseline IS NULL OR h.score > f.baseline + h.delta))
                   AND f.counter + 1 >= h.patience THEN h.epoch END,
         h.epoch
  FROM fold f JOIN h ON h.run_id = f.run_id AND h.i = f.i + 1
  WHERE f.stop_epoch IS NULL
), stops AS (
  SELECT run_id, stop_epoch, baseline, CAST(counter AS INTEGER) AS counter, last_epoch
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY i DESC) AS rn FROM fold WHERE i > 0)
  WHERE rn = 1
),
considered AS (
  SELECT m.run_id, m.epoch, m.valid_acc,
         CASE WHEN isnan(m.valid_acc) THEN NULL ELSE m.valid_acc END AS acc
  FROM merged m LEFT JOIN stops s ON m.run_id = s.run_id
  WHERE s.stop_epoch IS NULL OR m.epoch < s.stop_epoch
), best AS (
  SELECT *, greatest(0.0, coalesce(max(acc) OVER (PARTITION BY run_id ORDER BY epoch
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS best_before
  FROM considered
)
SELECT run_id, epoch, valid_acc FROM best WHERE acc IS NOT NULL AND acc > best_before
