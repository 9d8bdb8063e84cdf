-- Exported label of every raw prediction (0 to 0, 1 to 1), null and unknown otherwise.
SELECT run_id, id, prediction,
       CASE WHEN prediction IN (0, 1) THEN prediction END AS label,
       coalesce(prediction IN (0, 1), false) AS known
FROM pred_rows
