SELECT upload_id, vec_id, CAST(len(embedding) AS INTEGER) AS dim,
  CASE WHEN vec_id IS NULL THEN 'null_id' WHEN embedding IS NULL THEN 'null_embedding' WHEN len(embedding) = 0 THEN 'empty'
       WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element'
       WHEN list_bool_or(list_transform(embedding, lambda x: NOT isfinite(x))) THEN 'non_finite' ELSE 'ok' END AS status,
  CASE WHEN vec_id IS NOT NULL AND embedding IS NOT NULL AND (len(embedding) = 0 OR NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR NOT isfinite(x))))
       THEN sqrt(coalesce(list_sum(list_transform(embedding, lambda x: x * x)), 0)) END AS norm
FROM vectors
