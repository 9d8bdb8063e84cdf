-- Logged rate against eta_min + (base_lr - eta_min)(1 + cos(pi epoch / t_max)) / 2.
WITH merged AS (
  SELECT run_id, epoch, train_loss, train_acc, valid_loss, valid_acc, lr, logged_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY run_id, epoch
             ORDER BY logged_at DESC NULLS LAST, valid_acc DESC NULLS LAST, train_acc DESC NULLS LAST,
                      train_loss DESC NULLS LAST, valid_loss DESC NULLS LAST, lr DESC NULLS LAST) AS rn
    FROM run_epochs
  ) WHERE rn = 1
), e AS (
  SELECT m.run_id, m.epoch, m.lr,
         c.eta_min + (c.base_lr - c.eta_min) * (1 + cos(pi() * m.epoch / c.t_max)) / 2 AS expected_lr
  FROM merged m LEFT JOIN run_configs c ON m.run_id = c.run_id
)
SELECT run_id, epoch, lr, expected_lr, abs(lr - expected_lr) <= 1e-9 + 1e-6 * expected_lr AS matches
FROM e
