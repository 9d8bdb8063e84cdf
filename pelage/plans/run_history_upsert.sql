-- One history row per run and epoch: latest log, then larger valid_acc, then train_acc.
WITH merged AS (
  SELECT run_id, epoch, train_loss, train_acc, valid_loss, valid_acc, lr, logged_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, epoch
             ORDER BY logged_at DESC NULLS LAST, valid_acc DESC NULLS LAST, train_acc DESC NULLS LAST,
                      train_loss DESC NULLS LAST, valid_loss DESC NULLS LAST, lr DESC NULLS LAST) AS rn
    FROM run_epochs
  ) WHERE rn = 1
)
SELECT * FROM merged
