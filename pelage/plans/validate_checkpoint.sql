-- Baseline head on all labelled files with a vector: batches of 64 in file_id order,
-- class-weighted batch losses averaged by batch size, plain accuracy.
WITH store AS (
  SELECT file_id, backbone, extracted_at, features FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, backbone ORDER BY extracted_at DESC, features ASC) AS rn
    FROM image_features WHERE len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  ) WHERE rn = 1
), labelled AS (
  SELECT file_id, path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '(?s)^(.*)\.', 1) ELSE file_name END AS id,
         CASE WHEN starts_with(lower(file_name), 'cat') THEN 0 ELSE 1 END AS label, folder
  FROM image_files
  WHERE folder = 'train' AND NOT is_dir
    AND (ends_with(file_name, '.jpg') OR ends_with(file_name, '.jpeg') OR ends_with(file_name, '.png'))
), inputs AS (
  SELECT l.file_id, s.features FROM labelled l JOIN store s ON s.file_id = l.file_id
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
),
counts AS (SELECT label, count(*) AS n FROM labelled GROUP BY label),
weights AS (SELECT label, (SELECT sum(n) FROM counts)::DOUBLE / ((SELECT count(*) FROM counts) * n) AS w FROM counts),
rows AS (
  SELECT (row_number() OVER (ORDER BY l.file_id) - 1) // 64 AS batch_id, wt.w,
         list_max(g.logits) + ln(list_sum(list_transform(g.logits, lambda z: exp(z - list_max(g.logits)))))
           - g.logits[l.label + 1] AS loss,
         CASE WHEN list_position(g.logits, list_max(g.logits)) - 1 = l.label THEN 1 ELSE 0 END AS ok
  FROM labelled l JOIN logits g ON g.file_id = l.file_id JOIN weights wt ON wt.label = l.label
), batches AS (
  SELECT batch_id, count(*) AS n, sum(w * loss) / sum(w) AS loss, sum(ok) AS ok FROM rows GROUP BY batch_id
)
SELECT CAST(sum(n) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_batches,
       sum(n * loss) / sum(n) AS loss, sum(ok) / sum(n) AS accuracy
FROM batches
