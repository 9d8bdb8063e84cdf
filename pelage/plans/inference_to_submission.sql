-- Baseline-head predictions of the unlabelled files as id,label; integer ids in plain
-- decimal when every id is an integer.
WITH store AS (
  SELECT file_id, backbone, extracted_at, features FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, backbone ORDER BY extracted_at DESC, features ASC) AS rn
    FROM image_features WHERE len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  ) WHERE rn = 1
), unlabelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1) ELSE file_name END AS id,
         -1 AS label, folder
  FROM image_files
  WHERE folder = 'test' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), inputs AS (
  SELECT u.file_id, s.features FROM unlabelled u JOIN store s ON s.file_id = u.file_id
  WHERE s.backbone = 'stand_in_r18_pool'
), hp AS (
  SELECT name, shape, values FROM head_params
  WHERE run_id = 'hf-base' AND epoch = (SELECT max(epoch) FROM head_params WHERE run_id = 'hf-base')
), w AS (
  SELECT CAST(substr(name, 3, 1) AS INTEGER) AS layer, shape[2] AS n_in,
         unnest(values) AS w, generate_subscripts(values, 1) AS idx
  FROM hp WHERE name LIKE '%.weight'
), b AS (
  SELECT CAST(substr(name, 3, 1) AS INTEGER) AS layer, unnest(values) AS b,
         generate_subscripts(values, 1) - 1 AS j
  FROM hp WHERE name LIKE '%.bias'
), x0 AS (
  SELECT file_id, unnest(features)::DOUBLE AS v, generate_subscripts(features, 1) - 1 AS i FROM inputs
), z1 AS (
  SELECT x.file_id, (w.idx - 1) // w.n_in AS j, sum(x.v * w.w) AS z
  FROM x0 x JOIN w ON w.layer = 1 AND x.i = (w.idx - 1) % w.n_in GROUP BY 1, 2
), x1 AS (
  SELECT z1.file_id, z1.j AS i, greatest(z1.z + b.b, 0.0) AS v FROM z1 JOIN b ON b.layer = 1 AND b.j = z1.j
), z2 AS (
  SELECT x.file_id, (w.idx - 1) // w.n_in AS j, sum(x.v * w.w) AS z
  FROM x1 x JOIN w ON w.layer = 2 AND x.i = (w.idx - 1) % w.n_in GROUP BY 1, 2
), x2 AS (
  SELECT z2.file_id, z2.j AS i, greatest(z2.z + b.b, 0.0) AS v FROM z2 JOIN b ON b.layer = 2 AND b.j = z2.j
), z3 AS (
  SELECT x.file_id, (w.idx - 1) // w.n_in AS j, sum(x.v * w.w) AS z
  FROM x2 x JOIN w ON w.layer = 3 AND x.i = (w.idx - 1) % w.n_in GROUP BY 1, 2
), logits AS (
  SELECT z3.file_id, list(z3.z + b.b ORDER BY z3.j) AS logits
  FROM z3 JOIN b ON b.layer = 3 AND b.j = z3.j GROUP BY z3.file_id
), preds AS (
  SELECT u.id, CAST(list_position(l.logits, list_max(l.logits)) - 1 AS INTEGER) AS label
  FROM logits l JOIN unlabelled u ON u.file_id = l.file_id
), flag AS (SELECT bool_and(CASE WHEN regexp_full_match(id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(id) AS BIGINT) END IS NOT NULL) AS numeric_ids FROM preds)
SELECT CASE WHEN (SELECT numeric_ids FROM flag) THEN CAST(CASE WHEN regexp_full_match(id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(id) AS BIGINT) END AS VARCHAR) ELSE id END AS id, label
FROM preds
