-- Per run: epochs, best accuracy and its first epoch, final rate, re-logged epochs.
WITH merged AS (
  SELECT run_id, epoch, train_loss, train_acc, valid_loss, valid_acc, lr, logged_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, epoch
             ORDER BY logged_at DESC NULLS LAST, valid_acc DESC NULLS LAST, train_acc DESC NULLS LAST,
                      train_loss DESC NULLS LAST, valid_loss DESC NULLS LAST, lr DESC NULLS LAST) AS rn
    FROM run_epochs
  ) WHERE rn = 1
),
versions AS (
  SELECT run_id, epoch, count(*) AS v
  FROM (SELECT DISTINCT run_id, epoch, train_loss, train_acc, valid_loss, valid_acc, lr, logged_at FROM run_epochs)
  GROUP BY run_id, epoch
), m AS (
  SELECT *, CASE WHEN isnan(valid_acc) THEN NULL ELSE valid_acc END AS acc FROM merged
), per_run AS (
  SELECT run_id, CAST(count(*) AS INTEGER) AS n_epochs, max(epoch) AS last_epoch, max(acc) AS best_valid_acc
  FROM m GROUP BY run_id
)
SELECT p.run_id, p.n_epochs, p.last_epoch, p.best_valid_acc,
       (SELECT min(epoch) FROM m WHERE m.run_id = p.run_id AND m.acc = p.best_valid_acc) AS best_epoch,
       (SELECT lr FROM m WHERE m.run_id = p.run_id AND m.epoch = p.last_epoch) AS final_lr,
       (SELECT CAST(count(*) AS INTEGER) FROM versions v WHERE v.run_id = p.run_id AND v.v >= 2) AS n_relogged
FROM per_run p
