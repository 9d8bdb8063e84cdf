-- Length and validity (64 finite, non-null values) of every distinct feature row.
SELECT file_id, backbone, extracted_at, CAST(len(features) AS INTEGER) AS n_values,
       coalesce(len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0, false) AS valid
FROM (SELECT DISTINCT file_id, backbone, extracted_at, features FROM image_features)
