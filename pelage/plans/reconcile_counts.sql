-- Rows, ids and predictions per run, and whether they agree.
SELECT run_id, count(*) AS n_rows, count(id) AS n_ids, count(prediction) AS n_predictions,
       count(*) = count(id) AND count(*) = count(prediction) AS consistent
FROM pred_rows GROUP BY run_id
