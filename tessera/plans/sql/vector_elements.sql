SELECT upload_id, vec_id, CAST(i - 1 AS INTEGER) AS pos, embedding[i] AS value
FROM vectors, generate_series(1, greatest(len(embedding), 1)) AS g(i)
WHERE embedding IS NOT NULL AND i <= len(embedding)
