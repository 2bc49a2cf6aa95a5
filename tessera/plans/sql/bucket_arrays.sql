SELECT CAST(vec_id % 16 AS INTEGER) AS bucket, count(*) AS n, list(vec_id ORDER BY vec_id NULLS FIRST) AS vec_ids
FROM vectors GROUP BY 1
