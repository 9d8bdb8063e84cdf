-- Per saved head: tensor and parameter counts, completeness and shapes, metadata presence.
WITH r AS (
  SELECT h.run_id, h.epoch, h.name, h.shape, h.values, h.m, h.v, c.head_sizes,
         CASE WHEN regexp_extract(h.name, '^fc([0-9]+)\.(weight|bias)$', 1) <> ''
              THEN CAST(regexp_extract(h.name, '^fc([0-9]+)\.(weight|bias)$', 1) AS INTEGER) END AS k,
         regexp_extract(h.name, '^fc([0-9]+)\.(weight|bias)$', 2) AS kind,
         CAST(list_aggregate(h.shape, 'product') AS BIGINT) AS n
  FROM head_params h LEFT JOIN run_configs c ON h.run_id = c.run_id
), checked AS (
  SELECT *,
         coalesce(shape = CASE kind WHEN 'weight' THEN [head_sizes[k + 1], head_sizes[k]]
                                    WHEN 'bias' THEN [head_sizes[k + 1]] END, false)
         AND len(values) = n AND len(m) = n AND len(v) = n AND coalesce(len(head_sizes) = 4, false) AS ok
  FROM r
), per_head AS (
  SELECT run_id, epoch, CAST(count(*) AS INTEGER) AS n_tensors, CAST(sum(len(values)) AS BIGINT) AS n_params,
         list_sort(list(name)) = ['fc1.bias', 'fc1.weight', 'fc2.bias', 'fc2.weight', 'fc3.bias', 'fc3.weight']
           AND bool_and(coalesce(ok, false)) AS valid
  FROM checked GROUP BY run_id, epoch
)
SELECT p.run_id, p.epoch, p.n_tensors, p.n_params, p.valid,
       EXISTS (SELECT 1 FROM checkpoints c WHERE c.run_id = p.run_id AND c.epoch = p.epoch) AS has_meta
FROM per_head p
