WITH v AS MATERIALIZED (SELECT vec_id, embedding FROM vectors WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND coalesce(list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))), true)),
p AS (SELECT list_dot_product(a.embedding, b.embedding) AS score
      FROM v a JOIN v b ON len(a.embedding) = len(b.embedding) AND a.vec_id < b.vec_id)
SELECT floor(score * 10) / 10 AS bucket_low, count(*) AS pairs FROM p GROUP BY 1
