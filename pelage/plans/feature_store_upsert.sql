-- Latest valid vector per file and backbone; ties by the element-wise smallest vector.
WITH store AS (
  SELECT file_id, backbone, extracted_at, features FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, backbone ORDER BY extracted_at DESC, features ASC) AS rn
    FROM image_features WHERE len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  ) WHERE rn = 1
)
SELECT * FROM store
