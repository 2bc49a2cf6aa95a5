SELECT upload_id, vec_id,
       CASE WHEN embedding IS NULL OR list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN NULL
            WHEN len(embedding) = 0 THEN 0.0
            ELSE list_reduce(list_transform(embedding, lambda x: x * x), lambda a, b: a + b) END AS self_dot,
       CASE WHEN embedding IS NULL OR list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN NULL
            WHEN len(embedding) = 0 THEN false
            ELSE coalesce(isfinite(list_reduce(list_transform(embedding, lambda x: x * x), lambda a, b: a + b))
                 AND abs(list_reduce(list_transform(embedding, lambda x: x * x), lambda a, b: a + b) - 1) <= 1e-6, false) END AS unit
FROM vectors
