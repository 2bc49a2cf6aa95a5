WITH v AS MATERIALIZED (SELECT upload_id, vec_id, embedding FROM vectors WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND coalesce(list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))), true)),
p AS (SELECT a.upload_id, a.vec_id AS id, b.vec_id AS id2, list_dot_product(a.embedding, b.embedding) AS score
      FROM v a JOIN v b ON a.upload_id = b.upload_id AND len(a.embedding) = len(b.embedding) AND a.vec_id < b.vec_id)
SELECT upload_id, id, id2, score, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY score DESC, id, id2) AS INTEGER) AS pos
FROM p WHERE score > 0.5
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY score DESC, id, id2) <= 100
