WITH v AS MATERIALIZED (SELECT vec_id, embedding FROM vectors WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND coalesce(list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))), true)),
p AS (SELECT a.vec_id AS id, b.vec_id AS id2, list_dot_product(a.embedding, b.embedding) AS score
      FROM v a JOIN v b ON len(a.embedding) = len(b.embedding) AND a.vec_id < b.vec_id)
SELECT id, id2, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM p WHERE score > 0.5
QUALIFY rank() OVER (ORDER BY score DESC) <= 100
