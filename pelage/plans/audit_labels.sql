-- Per run: sorted distinct training labels, their count, contiguity, class match.
WITH per_run AS (
  SELECT run_id,
         coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))), []::INTEGER[]) AS labels,
         count(label) AS n_rows
  FROM scored_rows
  WHERE phase = 'train'
  GROUP BY run_id
)
SELECT run_id, labels, CAST(len(labels) AS INTEGER) AS k,
       len(labels) = 0 OR (list_min(labels) = 0 AND list_max(labels) = len(labels) - 1) AS contiguous,
       len(labels) = 2 AS matches_classes, n_rows
FROM per_run
