-- Every pair of an upload's vector with the same id in an earlier upload, compared one by one.
WITH distinct_rows AS (
    SELECT DISTINCT upload_id, vec_id, embedding FROM vector_batches WHERE vec_id IS NOT NULL
), judged AS (
    SELECT *,
        CASE WHEN len(embedding) > 0 AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
             THEN list_transform(embedding, lambda x: coalesce(x, 0)) ELSE []::DOUBLE[] END AS numbers
    FROM distinct_rows
), pairs AS (
    SELECT b.upload_id, b.vec_id, a.upload_id AS earlier,
        a.embedding IS NOT DISTINCT FROM b.embedding AS equal,
        CASE WHEN len(a.numbers) = len(b.numbers)
             THEN list_dot_product(a.numbers, b.numbers)
                  / nullif(sqrt(list_dot_product(a.numbers, a.numbers)) * sqrt(list_dot_product(b.numbers, b.numbers)), 0)
        END AS cosine
    FROM judged a JOIN judged b ON a.vec_id = b.vec_id AND a.upload_id < b.upload_id
)
SELECT upload_id, vec_id, CASE WHEN bool_or(equal) THEN 'equal' ELSE 'near' END AS match,
    min(earlier) AS first_upload_id, count(DISTINCT earlier) AS earlier_uploads
FROM pairs
WHERE equal OR cosine >= 0.999
GROUP BY upload_id, vec_id
