-- Per exported run: rows, null cells, id range (numeric or code point order), labels.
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
SELECT run_id, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS null_cells,
       CASE WHEN bool_and(id_int IS NOT NULL) THEN CAST(min(id_int) AS VARCHAR) ELSE min(id) END AS min_id,
       CASE WHEN bool_and(id_int IS NOT NULL) THEN CAST(max(id_int) AS VARCHAR) ELSE max(id) END AS max_id,
       list_sort(list_distinct(list(label))) AS labels
FROM rows GROUP BY run_id
