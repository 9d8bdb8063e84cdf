-- Whether all of a run's ids are integers, and each row's integer when they are.
WITH flags AS (
  SELECT run_id, bool_and(CASE WHEN regexp_full_match(id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(id) AS BIGINT) END IS NOT NULL) AS numeric_ids,
         count(*) FILTER (WHERE prediction IS NULL OR prediction NOT IN (0, 1)) AS n_bad
  FROM pred_rows GROUP BY run_id
), rows AS (
  SELECT p.run_id,
         CASE WHEN f.numeric_ids THEN CAST(CASE WHEN regexp_full_match(id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(id) AS BIGINT) END AS VARCHAR) ELSE p.id END AS id,
         p.prediction AS label,
         CASE WHEN f.numeric_ids THEN CASE WHEN regexp_full_match(id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(id) AS BIGINT) END END AS id_int
  FROM pred_rows p JOIN flags f ON f.run_id = p.run_id
  WHERE f.n_bad = 0
)
SELECT p.run_id, p.id, p.prediction, f.numeric_ids,
       CASE WHEN f.numeric_ids THEN CASE WHEN regexp_full_match(id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(id) AS BIGINT) END END AS id_int
FROM pred_rows p JOIN flags f ON f.run_id = p.run_id
